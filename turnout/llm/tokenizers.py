"""Column expressions that count the tokens in ``text``."""

import base64
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import Column, SparkSession

from turnout.llm.texts import map_texts

# Pre-tokenization regex that GPT-2-style byte-level BPE uses to split text before merging.
GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def bpe_token_count(
    spark: SparkSession, ranks_file: str | Path, split_pattern: str = GPT2_SPLIT_PATTERN
) -> Column:
    """Return the exact byte-level BPE token count of ``text`` of any length, or 0 for null.

    Special token strings are encoded as ordinary text.

    Args:
        ranks_file: Vocabulary file on the driver, with a Base64 token and its rank on each line.
            The vocabulary is broadcast; its size does not depend on the corpus.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def build_encoding(pattern: str) -> tiktoken.Encoding:
        name = f"file:{Path(ranks_file).name}"
        return tiktoken.Encoding(
            name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    text_encoding, word_encoding = (
        spark.sparkContext.broadcast(build_encoding(p))
        for p in (split_pattern, "(?s).+")
    )

    def count_tokens(text: str) -> int:
        try:
            return len(text_encoding.value.encode_to_numpy(text, disallowed_special=()))
        except ValueError:
            # A run of a million spaces overflows tiktoken's regex engine, so fall back to `regex`.
            words = (match[0] for match in regex.finditer(split_pattern, text))
            return sum(len(word_encoding.value.encode_ordinary(word)) for word in words)

    return map_texts(
        lambda texts: [count_tokens(text.decode(errors="replace")) for text in texts],
        "long",
    )
