"""Splitting texts as BPE tokenizers do: fast for Latin script, by the tokenizer itself for everything else."""

from __future__ import annotations

import functools
import json
import os
import re

#: Letters and numbers up to U+024F. In texts of these and common punctuation all Unicode versions agree on classes.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
NUMBERS = "0-9²³¹¼-¾"
UNCOMMON = re.compile("[^\x00-\x1b\x20-ɏ‐-‧‰-⁞€]").search

#: How the byte-level vocabulary splits texts, spaces included.
SPACED = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+")

#: How the vocabulary with word ends splits lower-cased texts; white space is dropped.
UNSPACED = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")

#: Words whose tokens a Python process remembers at most.
REMEMBERED = 1_000_000


@functools.lru_cache(maxsize=4)
def tokenizer(tokenizer_json: str):
    """The tokenizer of a vocabulary file's text; a Python process builds it once."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


@functools.lru_cache(maxsize=4)
def special_tokens(tokenizer_json: str) -> re.Pattern:
    """Finds the texts of special tokens, which tokenizers read as one token each."""
    found = [re.escape(t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]]
    return re.compile("|".join(found) or r"(?!)")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in `folder`, which defaults to TOKENIZER_DIR. Tasks get it with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
