"""Token counts of document sections, from one encoding of the whole document.

Encoding sections one by one gives other tokens than encoding the document, because tokens span their borders.  Here
each document is encoded once; the byte lengths of its tokens give every token's span, and a sorted search joins the
spans to the sections.  A token that crosses a border goes to one section by a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadrank.llm.store import table
from leadrank.llm.text import small_batches, text_bytes

#: How the rank files' vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
RULES = ("first", "last", "most")

_encodings: dict[str, tuple] = {}


def _encoding(path: str):
    """The encoding of a rank file and the bytes of each of its tokens; one per process."""
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encodings[path]


def _encode(encoding, text: str) -> np.ndarray:
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:  # about a million white-space characters in a row are too many for the splitter
        cuts = [0, *(m.end() for m in re.finditer(r"\s{100000}(?=\s\s)", text)), len(text)]
        return np.concatenate([encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:])])


def allot(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token.  Both lists hold ascending end offsets of spans that cover the same text.

    ``first``: the section of the token's first byte; ``last``: of its last byte; ``most``: the one that holds most of
    its bytes, the earlier one of equals.
    """
    starts = np.concatenate([[0], token_ends])[:-1]
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    if rule == "first":
        return first
    if rule == "last":
        return last
    best, most = first.copy(), np.minimum(section_ends[first], token_ends) - starts
    for step in range(1, int((last - first).max(initial=0)) + 1):
        crossing = np.flatnonzero(last - first >= step)
        k = first[crossing] + step
        held = np.minimum(section_ends[k], token_ends[crossing]) - section_ends[k - 1]
        more = held > most[crossing]
        best[crossing[more]], most[crossing[more]] = k[more], held[more]
    return best


def section_tokens(docs: DataFrame, vocabulary: str | None = None, rule: str = "first") -> DataFrame:
    """Tokens of every line of every document.

    ``docs`` needs doc_id and text; other columns are ignored.  A section is a line with its line break.  ``vocabulary``
    is the path of a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names on each
    machine.  Returns doc_id, section (from 0), start_byte, n_bytes, n_tokens and document_tokens.  The sections' tokens
    add up to the document's.  A null or empty text is one empty section without tokens;
    a run of white space that the splitter can't take at once is encoded in parts of 100,000 characters.  Repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    names = ["doc_id", "section", "start_byte", "n_bytes", "n_tokens", "document_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            breaks, parts = np.flatnonzero(data == 10) + 1, []
            for i, text in enumerate(batch.column("text").to_pylist()):
                a, b = offsets[i], offsets[i + 1]
                ends = breaks[np.searchsorted(breaks, a, "right") : np.searchsorted(breaks, b, "right")] - a
                if not len(ends) or ends[-1] < b - a:
                    ends = np.append(ends, b - a)
                spans = np.cumsum(lengths[_encode(encoding, text)]) if text else np.zeros(0, np.int64)
                n = np.bincount(allot(spans, ends, rule), minlength=len(ends))
                starts = np.concatenate([[0], ends[:-1]])
                parts.append((np.full(len(ends), i), np.arange(len(ends)), starts, ends - starts, n, np.full(len(ends), len(spans))))
            of, *rest = (np.concatenate(c) for c in zip(*parts))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(of)), *map(pa.array, rest)], names)

    schema = "doc_id long, section long, start_byte long, n_bytes long, n_tokens long, document_tokens long"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(count, schema)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(table(spark, data_dir, "documents"))
