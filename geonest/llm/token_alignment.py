"""How the tokens of two tokenizers correspond, over a whole collection.

Both tokenizers cut a text into consecutive runs of bytes.  Where both end a
token at the same byte, a group of tokens ends; a token of one is linked to
those of the other with which it shares bytes.  The number of links that an id
pair has in all documents tells which tokens stand for each other.

A task takes documents in blocks and works on Arrow columns: token lists are
flattened with their document's index, lengths are summed within each document,
a hash join on document and end finds the common ends, and ``group_by`` counts
the pairs of the block.  Spark adds up the blocks' counts.  A block then gets
back the totals of its own pairs only, so nothing that grows with the
collection is broadcast or held by one task.

Rows: a null or empty text, or one whose bytes a tokenizer doesn't keep (it may
normalise letters), has no tokens.  Ids may repeat or be null; each row is a
document.  One document is always in one block.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.operators.staging import stage
from geonest.sources.tables import read_table

TOKENIZER_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_BYTES = 2_000_000
# Stretches of text whose tokens a worker remembers.
REMEMBERED = 300_000
# Both tokenizers begin a new token at a single space between other characters.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
END_BITS = 40
ID_BITS = 32

BLOCKS = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links binary, pairs array<long>, times array<long>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class ByteTokenizer:
    """A byte-level tokenizer: each character of a token stands for a byte."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        # Printable bytes stand for themselves; the others follow from 256 on, in order.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if all(c in byte_of for c in token)}
        self.splits = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class PieceTokenizer:
    """A tokenizer of pieces that write a space as U+2581 and puts one before each text."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_proto=definition)
        pieces = [self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.get_piece_size())]
        self.bytes_of = {
            i: bytes([int(p[3:5], 16)]) if self.tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        }
        self.splits = not any(re.search("[^▁]▁", p) for p in pieces)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


class PairEncoder:
    """Tokens of both tokenizers for whole texts, remembering those of the stretches between single spaces."""

    def __init__(self, first: bytes, second: bytes):
        self.tokenizers = ByteTokenizer(first), PieceTokenizer(second)
        self.splits = all(t.splits for t in self.tokenizers)
        self.lengths = []
        for tokenizer in self.tokenizers:
            lengths = np.zeros(max(tokenizer.bytes_of) + 1, dtype=np.int64)
            lengths[list(tokenizer.bytes_of)] = [len(b) for b in tokenizer.bytes_of.values()]
            self.lengths.append(lengths)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _learn(self, parts: list[str]) -> None:
        found = [t.encode(parts) for t in self.tokenizers]
        for part, *ids in zip(parts, *found):
            wanted = (" " + part).encode()
            same = all(b"".join(t.bytes_of.get(i, b"") for i in own) == wanted for t, own in zip(self.tokenizers, ids))
            self.known[part] = tuple(np.array(own, dtype="<i4").tobytes() for own in ids) if same else None

    def __call__(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids of each text under both tokenizers; none where a tokenizer changes the text."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [(BOUNDARY.split(t) if self.splits else [t]) if t else [] for t in texts]
        self._learn(list({part for parts in split for part in parts if part not in self.known}))
        first, second = [], []
        for parts in split:
            ids = [self.known[part] for part in parts]
            usable = ids if None not in ids else []
            first.append(b"".join([a for a, _ in usable]))
            second.append(b"".join([b for _, b in usable]))
        return first, second


@lru_cache(maxsize=1)
def _encoder(first: bytes, second: bytes) -> PairEncoder:
    return PairEncoder(first, second)


def token_lists(packed: list[bytes]) -> pa.ListArray:
    """The documents' packed ids as a column of lists."""
    offsets = np.cumsum([0] + [len(p) // 4 for p in packed])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))


def token_ends(tokens: pa.ListArray, lengths: np.ndarray) -> np.ndarray:
    """Document and end byte of every token in one ascending key."""
    document = pc.list_parent_indices(tokens).to_numpy()
    own = pa.array(lengths[pc.list_flatten(tokens).to_numpy()])
    sums = np.concatenate([[0], pc.cumulative_sum(own).to_numpy()])
    before = sums[tokens.offsets.to_numpy()[:-1]]
    return (document << END_BITS) | (sums[1:] - before[document])


def common_ends(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The keys that both have, in order."""
    ends = pa.table({"end": first}).join(pa.table({"end": second}), "end", join_type="inner", use_threads=False)
    return np.sort(ends["end"].to_numpy())


def group_texts(tokens: tuple[pa.ListArray, pa.ListArray], ends: tuple[np.ndarray, np.ndarray], common: np.ndarray) -> pa.Array:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    sides = []
    for own, end in zip(tokens, ends):
        offsets = np.concatenate([[0], np.searchsorted(end, common) + 1])
        ids = pc.list_flatten(own).cast(pa.string())
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids), ","))
    groups = pc.binary_join_element_wise(*sides, "|")
    per_document = np.searchsorted(common, np.arange(len(tokens[0]) + 1) << END_BITS)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(per_document, pa.int32()), groups), ";")


def linked_pairs(tokens: tuple[pa.ListArray, pa.ListArray], ends: tuple[np.ndarray, np.ndarray], common: np.ndarray) -> pa.Table:
    """``document, pair, n``: how many links of a document hold an id pair.

    Two tokens that overlap share one run of bytes, which ends where either ends.
    """
    either = np.sort(np.concatenate([ends[0], np.delete(ends[1], np.searchsorted(ends[1], common))]), kind="stable")
    a, b = (pc.list_flatten(own).to_numpy()[np.searchsorted(end, either)].astype(np.int64) for own, end in zip(tokens, ends))
    links = pa.table({"document": either >> END_BITS, "pair": (a << ID_BITS) | b})
    counts = links.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")])
    return counts.rename_columns({"count_all": "n"})


def _pack(positions: np.ndarray) -> bytes:
    """Ascending numbers as differences, in byte planes, compressed."""
    planes = np.diff(positions, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel(), dtype=np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def _aligned_block(block: pa.RecordBatch, encoder: PairEncoder, number: int) -> pa.RecordBatch:
    tokens = tuple(map(token_lists, encoder(block.column("text").to_pylist())))
    ends = tuple(map(token_ends, tokens, encoder.lengths))
    common = common_ends(*ends)
    counts = linked_pairs(tokens, ends, common)
    totals = counts.group_by("pair", use_threads=False).aggregate([("n", "sum")])
    place = pc.index_in(counts["pair"], totals["pair"]).to_numpy()
    document, n = counts["document"].to_numpy(), counts["n"].to_numpy()
    order = np.lexsort((place, document))
    places = np.repeat(place[order], n[order])
    n_links = np.bincount(document, n, len(block)).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(n_links)])
    groups = group_texts(tokens, ends, common).to_pylist()
    # The block's pairs stand in its first row.
    own = [pa.array([column.to_pylist()] + [None] * (len(block) - 1), pa.list_(pa.int64())) for column in (totals["pair"], totals["n_sum"])]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(block), number)),
            block.column("doc_id"),
            *(pc.list_value_length(t).cast(pa.int64()) for t in tokens),
            pa.array(np.bincount(common >> END_BITS, minlength=len(block)).astype(np.int64)),
            pa.array(n_links),
            pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
            pa.array([_pack(places[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
            *own,
        ],
        ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "pairs", "times"],
    )


def align(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """Align every row of ``docs(doc_id, text)``; staged, a row for each document, in numbered blocks.

    ``links`` has a document's links as places in its block's ``pairs``, which
    with ``times`` (their links in the block) stand in one row of the block.
    """
    definitions = []
    for path in (tokenizer_file, piece_file):
        with open(path, "rb") as file:
            definitions.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(definitions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for block in _blocks(batches):
            yield _aligned_block(block, _encoder(*shared.value), number)
            number += 1

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stage(rows.mapInArrow(run, BLOCKS), "aligned-tokens")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, a_id, b_id, n, best``: links of each id pair in all documents; ``best`` if no pair of its ``b_id`` has more."""
    found = aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    totals = found.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    totals = totals.select("pair", F.shiftright("pair", ID_BITS).alias("a_id"), F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("b_id"), "n")
    totals = stage(totals, "pair-counts")
    most = totals.groupBy("b_id").agg(F.max("n").alias("most"))
    return totals.join(most, "b_id").select("pair", "a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("best"))


def with_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document: sizes, links of best pairs, and the sum of its links' counts."""
    asked = aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(counts.select("pair", "n", "best"), "pair").select(F.col("block").alias("asked_by"), "place", "n", "best")

    def look_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
        place = answers["place"].to_numpy()
        n, best = np.zeros((2, len(place)), dtype=np.int64)
        n[place], best[place] = answers["n"].to_numpy(), answers["best"].to_numpy()
        sums = [(int(best[at].sum()), int(n[at].sum())) for at in map(_unpack, documents["links"].to_pylist(), documents["n_links"].to_pylist())]
        n_best, count_sum = (pa.array(c, pa.int64()) for c in zip(*sums))
        columns = [documents[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
        return pa.table([*columns, n_best, count_sum, documents["groups_sha256"]], names=[c.split()[0] for c in RESULT.split(", ")])

    return aligned.drop("pairs", "times").groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(look_up, RESULT)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of two tokenizers on every document, with corpus-wide counts of its links."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, PIECE_FILE))
    return with_counts(aligned, pair_counts(aligned))
