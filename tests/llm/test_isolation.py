"""Check that the core library does not depend on the optional text operators."""

import re
from pathlib import Path

import mapweave


def test_core_modules_do_not_reference_llm_package():
    root = Path(mapweave.__file__).parent
    core_modules = set(root.rglob("*.py")) - set(root.glob("llm/*.py"))
    assert [
        path.name for path in core_modules if re.search(r"\bllm\b", path.read_text())
    ] == []
