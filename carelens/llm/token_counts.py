"""Exact token counts of a corpus without encoding any document."""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from carelens.llm.frames import partitions
from carelens.workspace import cut_lineage

#: So many of the commonest pre-tokens, at most, are known to every task.
COMMON = 200_000
#: Longer pre-tokens are known by their SHA-256 digest, which has 64 characters.
NAME_CHARS = 40
#: Pre-tokens that no task meets so often are not looked at as common ones.
OFTEN = 4
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Where a byte-level tokenizer always begins a new token: at a space before a
#: visible character, between a letter and an ASCII character that is none (but
#: not after an apostrophe), and after a single line break.
EDGE = re.compile(rf"(?= \S)|(?<=[{LETTER}])(?=[\x00-@\[-`{{-\x7f])|(?<=[!-&(-@\[-`{{-~])(?=[{LETTER}])|(?<=[!-~]\n)(?=[!-~{LETTER}])")
PACKED = "part int, pieces string, sizes binary, rows binary, tokens binary"


@lru_cache(maxsize=1)
def _tokenizer(source: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(source)


def _special_strings(source: str) -> list[str]:
    """The tokenizer's special strings; raises for tokenizers whose tokens can cross a pre-token."""
    spec = json.loads(source)
    split = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("token counts by pre-token need a byte-level tokenizer without normalizer or prefix space")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("special tokens that take in white space or depend on word edges are not supported")
    return [t["content"] for t in spec["added_tokens"]]


def pre_tokens(text: str, specials: re.Pattern | None) -> list[str]:
    """Parts of a text that no token crosses; a special string stands alone."""
    if specials is None or not specials.search(text):
        return EDGE.split(text)
    return [piece for i, part in enumerate(specials.split(text)) for piece in ([part] if i % 2 else EDGE.split(part))]


def _name(piece: str) -> str:
    return piece if len(piece) <= NAME_CHARS else hashlib.sha256(piece.encode()).hexdigest()


def _lengths(source: str, pieces: list[str]) -> list[int]:
    """Tokens of each piece."""
    encoder = _tokenizer(source)
    return [len(x) for at in range(0, len(pieces), 2_000) for x in encoder.encode_batch_fast(pieces[at : at + 2_000], add_special_tokens=False)]


def common_pre_tokens(texts: DataFrame, source: str, specials: re.Pattern | None, most: int) -> dict[str, int]:
    """Tokens of the commonest pre-tokens, ``most`` at most, by name."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def table() -> pa.RecordBatch:
            often = {piece: n for piece, n in seen.items() if n >= OFTEN}
            return pa.RecordBatch.from_arrays([pa.array(often.keys(), pa.string()), pa.array(often.values(), pa.int64())], ["piece", "n"])

        for batch in batches:
            for value in batch.column("text"):
                seen.update(pre_tokens(value.as_py() or "", specials))
                if len(seen) > 400_000:
                    yield table()
                    seen.clear()
        yield table()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("piece").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(map(_name, pieces), pa.string()), pa.array(_lengths(source, pieces), pa.int32())], ["name", "tokens"])

    counted = texts.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    levels = cut_lineage(counted.withColumn("level", F.floor(F.log2("n") * 8)))
    room, lowest = most, None
    for level, n in sorted(levels.groupBy("level").count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        lowest = level
    if lowest is None:
        return {}
    top = levels.filter(F.col("level") >= lowest).select("piece").mapInArrow(encode, "name string, tokens int").toArrow()
    return dict(zip(top["name"].to_pylist(), top["tokens"].to_pylist()))


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """``key, n_tokens`` of every document, as the tokenizer file's library counts them.

    Pre-tokens are encoded, not documents; a document's count is the sum over
    its pre-tokens.  The ``common`` most frequent ones, a table of bounded
    size, are encoded first and looked up inside the tasks.  All others are
    shuffled to the task that encodes them, packed with the documents that
    hold them; none of them is frequent.

    Null and empty texts have 0 tokens.  Rows that share a key count as one
    document, rows without a key are left out, and extra columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    strings = sorted(_special_strings(source), key=len, reverse=True)
    specials = re.compile(f"({'|'.join(map(re.escape, strings))})") if strings else None
    texts = docs.select(F.col(key).cast("long").alias("row"), F.col(text).alias("text")).filter("row is not null")
    known = docs.sparkSession.sparkContext.broadcast(common_pre_tokens(texts, source, specials, common))
    parts = partitions(docs)

    def packed(part: int, pieces: list[str], rows: list[int], tokens: list[int]) -> dict:
        sizes = np.fromiter(map(len, pieces), np.uint32, len(pieces))
        return {"part": part, "pieces": "".join(pieces), "sizes": sizes.tobytes(), "rows": np.array(rows, np.int64).tobytes(), "tokens": np.array(tokens, np.int64).tobytes()}

    schema = pa.schema([("part", pa.int32()), ("pieces", pa.string()), ("sizes", pa.binary()), ("rows", pa.binary()), ("tokens", pa.binary())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = known.value.get
        rows, totals, rare, held = [], [], [], 0

        def table() -> pa.RecordBatch:
            dealt: dict[int, list] = {}
            for piece, row in sorted(rare):
                dealt.setdefault(zlib.crc32(piece.encode()) % parts, []).append((piece, row))
            out = [packed(part, *map(list, zip(*found)), []) for part, found in dealt.items()]
            return pa.RecordBatch.from_pylist([*out, packed(rows[0] % parts, [], rows, totals)] if rows else out, schema)

        for batch in batches:
            for row, value in zip(batch.column("row").to_pylist(), batch.column("text")):
                total = 0
                for piece in pre_tokens(value.as_py() or "", specials):
                    tokens = of(piece if len(piece) <= NAME_CHARS else _name(piece))
                    if tokens is None:
                        rare.append((piece, row))
                        held += 100 + len(piece)
                    else:
                        total += tokens
                rows.append(row)
                totals.append(total)
                if held > 50_000_000 or len(rows) > 100_000:
                    yield table()
                    rows, totals, rare, held = [], [], [], 0
        yield table()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths: dict[str, int] = {}
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

        def table() -> pa.RecordBatch:
            rows, tokens = map(np.concatenate, zip(*found))
            distinct, at = np.unique(rows, return_inverse=True)
            sums = np.zeros(len(distinct), np.int64)
            np.add.at(sums, at, tokens)
            return pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(sums)], ["row", "n"])

        for batch in batches:
            for pack in batch.to_pylist():
                rows, tokens = np.frombuffer(pack["rows"], np.int64), np.frombuffer(pack["tokens"], np.int64)
                if pack["sizes"]:
                    ends = np.cumsum(np.frombuffer(pack["sizes"], np.uint32), dtype=np.int64).tolist()
                    pieces = [pack["pieces"][a:b] for a, b in zip([0, *ends], ends)]
                    if len(lengths) > 500_000:
                        lengths.clear()
                    new = list(set(pieces) - lengths.keys())
                    lengths.update(zip(new, _lengths(source, new)))
                    tokens = np.fromiter(map(lengths.get, pieces), np.int64, len(pieces))
                found.append((rows, tokens))
            if sum(len(rows) for rows, _ in found) > 2_000_000:
                yield table()
                del found[1:]
        yield table()

    dealt = texts.mapInArrow(split, PACKED).repartitionById(parts, "part")
    return dealt.mapInArrow(add_up, "row long, n long").groupBy(F.col("row").alias(key)).agg(F.sum("n").alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sizes = docs.groupBy("doc_id").agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))).cast("long")).alias("n_bytes"))
    return sizes.join(token_counts(docs, tokenizer), "doc_id").withColumn("over_limit", F.col("n_tokens") > limit)
