"""Tokenizer file loading and the storage format for token IDs."""

import os
from pathlib import Path

import numpy as np

# A ``token_ids`` column is binary: one little-endian unsigned 32-bit integer per token.
TOKEN_ID = np.dtype("<u4")


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file on the submitting machine. Relative paths resolve against ``$TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
