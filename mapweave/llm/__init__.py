"""Prepare text for training language models: filter, deduplicate, sanitise and tokenise it on Spark."""

from mapweave.llm.bpe import decode_tokens, encode_texts, reencode_texts, unpack_ids
from mapweave.llm.chat import format_chats, read_chats
from mapweave.llm.decontamination import find_benchmark_items
from mapweave.llm.language_id import fit_language_model, identify_languages
from mapweave.llm.licenses import scan_licenses
from mapweave.llm.pii import sanitise
from mapweave.llm.quality import fit_references, judge_quality
from mapweave.llm.simhash import drop_near_duplicates, near_duplicate_groups
from mapweave.llm.token_files import read_token_files, write_token_files
from mapweave.llm.url_filter import fit_url_model, judge_urls

__all__ = [
    "decode_tokens",
    "drop_near_duplicates",
    "encode_texts",
    "find_benchmark_items",
    "fit_language_model",
    "fit_references",
    "fit_url_model",
    "format_chats",
    "identify_languages",
    "judge_quality",
    "judge_urls",
    "near_duplicate_groups",
    "read_chats",
    "read_token_files",
    "reencode_texts",
    "sanitise",
    "scan_licenses",
    "unpack_ids",
    "write_token_files",
]
