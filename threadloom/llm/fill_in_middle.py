"""Fill-in-the-middle rewriting: documents whose middle is moved to the end, behind sentinels.

A text is emitted as pieces of at most PIECE code points, keyed by document and place in the
output. One shuffle by document and a sort inside each partition bring the pieces into output
order (Spark's repartition-and-sort-within-partitions), so whoever reads them can write, hash
or encode a document of any length as a stream. The way back reads that output alone: it
finds the sentinels and puts the parts into their old order again.

A text is left as it is ("plain") when it is empty, contains a sentinel, or by chance (10 %).
Of the others, four fifths read prefix, suffix, middle ("psm") and the rest suffix, prefix,
middle ("spm"). All chances and cuts come from a hash of the document's id, so they are the
same in every run. A null text counts as empty; a null id is hashed as an empty one. Rows
that repeat an id are documents of their own, cut by the same draws.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.tables import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINELS = (PREFIX, SUFFIX, MIDDLE)
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Code points in a piece.
PIECE = 4096
ROWS_AT_ONCE = 2048

PIECES = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long, place int, piece string"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def draws(doc_id: int | None) -> tuple[int, int, int, int]:
    """Four numbers of 32 bits that depend on the id alone."""
    return struct.unpack(">4I", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def segments(doc_id: int | None, text: str) -> tuple[str, int | None, int | None, list[tuple[str, int, int]]]:
    """Form, length of prefix and middle, and the output as (sentinel, start, end) of the text."""
    one, two, three, four = draws(doc_id)
    if not text or any(x in text for x in SENTINELS) or three % 100 >= 100 - PLAIN_PERCENT:
        return "plain", None, None, [("", 0, len(text))]
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    prefix, middle, suffix = (PREFIX, 0, first), (MIDDLE, first, second), (SUFFIX, second, len(text))
    spm = four % 100 < SUFFIX_FIRST_PERCENT
    return "spm" if spm else "psm", first, second - first, [suffix, prefix, middle] if spm else [prefix, suffix, middle]


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)


def arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in columns.split(", "))])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows as tuples, converted some at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*[x.to_pylist() for x in batch.slice(at, ROWS_AT_ONCE).columns])


def output_pieces(documents: DataFrame) -> DataFrame:
    """The rewritten documents as pieces (columns of PIECES), in order within each partition.

    All pieces of a row of ``documents`` lie in one partition, one after the other by
    ``place``; joined they are the document's new text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for row, doc_id, text in rows_of(batches):
                text = text or ""
                form, prefix, middle, order = segments(doc_id, text)
                place = 0
                for sentinel, start, end in order:
                    for at in range(start, max(end, start + 1), PIECE):
                        yield row, doc_id, len(text), form, prefix, middle, place, (
                            sentinel if at == start else "") + text[at:min(at + PIECE, end)]
                        place += 1
        return batches_of(pieces(), arrow_schema(PIECES))

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECES).repartition("row").sortWithinPartitions("row", "place")


def original_parts(form: str, pieces: Iterator[str]) -> Iterator[tuple[int, str]]:
    """The text between the sentinels as (part, piece): prefix 0, middle 1, suffix 2.

    A sentinel may be split between pieces. In a plain text nothing is searched for.
    """
    part, rest = 0, ""
    parts = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
    for piece in pieces:
        rest += piece
        while form != "plain" and (found := min(((at, x) for x in SENTINELS if (at := rest.find(x)) >= 0), default=None)):
            at, sentinel = found
            yield part, rest[:at]
            part, rest = parts[sentinel], rest[at + len(sentinel):]
        open_end = 0 if form == "plain" else next((n for n in (2, 1) if any(rest.endswith(x[:n]) for x in SENTINELS)), 0)
        yield part, rest[:len(rest) - open_end]
        rest = rest[len(rest) - open_end:]
    yield part, rest


def documents_of(rows: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows that follow each other and share ``row``: the document's columns and its pieces, as a stream."""
    row = next(rows, None)
    while row is not None:
        document = row[:6]

        def own() -> Iterator[tuple]:
            nonlocal row
            while row is not None and row[0] == document[0]:
                yield row
                row = next(rows, None)
        pieces = own()
        yield document, pieces
        for _ in pieces:
            pass


def digests(output: DataFrame) -> DataFrame:
    """Per document, the hashes of its new text and of its restored one (columns of DIGESTS).

    The restored text comes from the pieces and form of :func:`output_pieces` alone. In both
    orders only the suffix stands before its turn, so it alone is held back; what a task holds
    never exceeds one document.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for document, own in documents_of(rows_of(batches)):
                new, restored, waiting = hashlib.sha256(), hashlib.sha256(), []

                def streamed() -> Iterator[str]:
                    for x in own:
                        new.update(x[-1].encode())
                        yield x[-1]
                for part, text in original_parts(document[3], streamed()):
                    if part == 2:
                        waiting.append(text.encode())
                    else:
                        restored.update(text.encode())
                for x in waiting:
                    restored.update(x)
                yield *document[1:], new.hexdigest(), restored.hexdigest()
        return batches_of(rows(), arrow_schema(DIGESTS))

    return output.mapInArrow(read, DIGESTS)


def middle_last_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rewritten and restored: form, cut points and the hashes of both texts."""
    return digests(output_pieces(load(spark, data_dir, "documents")))
