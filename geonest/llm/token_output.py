"""Writing a collection as token ids in plane files, and reading it back.

Documents are dealt out by ranges of their id and each task writes one file, so
files in order hold the documents in order.  A task writes under a new name and
reports it; only reported files belong to the output, so a task that is run
again leaves nothing wrong behind.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geonest.llm.plane_files import PlaneReader, PlaneWriter
from geonest.operators.staging import stage
from geonest.session import run_dir
from geonest.sources.tables import read_table

END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a worker remembers; each takes about 330 bytes.
REMEMBERED = 200_000
BATCH_BYTES = 2_000_000
# Documents whose words a worker holds at once.
ENCODED_TOGETHER = 400
# Words that the tokenizer's model gets in one call.
ASKED_TOGETHER = 2000
# Arrow takes these for white space, the tokenizer has tokens for them.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACE = re.compile(rf"[^\S{SEPARATORS}]+")
# Stands for letters that become several, as U+0130 does. No piece of a text has a space.
SEVERAL = " "


class _LetterTable(dict):
    """What the tokenizer's model sees of a single letter, found when first needed; ``SEVERAL`` if not one letter."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        # Stands between words that are translated together.
        self[ord("\n")] = "\n"

    def __missing__(self, code: int) -> str:
        letter = self.tokenizer.normalizer.normalize_str(chr(code))
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        self[code] = pieces[0][0] if len(letter) == len(pieces) == 1 and letter.isalpha() else SEVERAL
        return self[code]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering the ids of words.

    No token of such a tokenizer spans white space, so a text's ids are those
    of its words.  Most words are Latin letters with or without punctuation
    behind them.  The tokenizer treats those two as separate pieces and letters
    one by one, so its model can be asked directly, for many words in one call,
    which is much faster than encoding each new word as a text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.by_space = Tokenizer(self.model)
        self.by_space.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.by_space.get_vocab()
        suffix = getattr(self.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.letters = _LetterTable(self.tokenizer)
        self.known: dict[str, bytes] = {"": b""}

    def _ask(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, written as the model sees them."""
        found = self.by_space.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
        found = np.array(found, dtype="<u4")
        ends = (4 * np.flatnonzero(self.ends_word[found]) + 4).tolist()
        if len(ends) != len(words):
            # The model doesn't mark where words end.
            return [_packed([token.id for token in self.model.tokenize(word)]) for word in words]
        data = found.tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _remember(self, words: list[str]) -> None:
        whole = []
        plain, accented = ([], []), ([], [])
        for word in words:
            stem = word.rstrip(punctuation)
            if stem.isalpha() and (stem.isascii() or max(stem) < "\u0300"):
                own, stems = plain if stem.isascii() else accented
                own.append(word)
                stems.append(stem)
            else:
                whole.append(word)
        for own, stems in (plain, accented):
            # Many words are translated at once, which is fast for ASCII letters.
            seen = "\n".join(stems).translate(self.letters).split("\n")
            asked = [letters for letters in dict.fromkeys(seen) if letters and SEVERAL not in letters]
            answers = (self._ask(asked[at : at + ASKED_TOGETHER]) for at in range(0, len(asked), ASKED_TOGETHER))
            ids = dict(zip(asked, chain.from_iterable(answers)))
            for word, stem, letters in zip(own, stems, seen):
                if letters not in ids:
                    whole.append(word)
                elif len(word) == len(stem):
                    self.known[word] = ids[letters]
                else:
                    mark = word[len(stem) :]
                    if mark not in self.known:
                        self.known[mark] = _packed(self.tokenizer.encode(mark, add_special_tokens=False).ids)
                    self.known[word] = ids[letters] + self.known[mark]
        for word, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self.known[word] = _packed(found.ids)

    def __call__(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        split = _words(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        coded = pc.list_flatten(split).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            # Most words of a large collection are found once; those met again are worth their room.
            self.known = {"": b""} | {word: self.known[word] for word in words if word in self.known}
        self._remember([word for word in words if word not in self.known])
        ids = [self.known[word] for word in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        # Each word of the texts takes its ids from those of the distinct words.
        word = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        at = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])
        data = np.frombuffer(b"".join(ids), dtype="<u4")[at].tobytes()
        of_text = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
        bounds = (4 * ends[np.concatenate([[0], np.cumsum(of_text)])]).tolist()
        return [data[start:end] for start, end in zip(bounds, bounds[1:])]


def _words(texts: pa.Array) -> pa.Array:
    """For each text a list of what is between the tokenizer's white space."""
    if pc.any(pc.match_substring_regex(texts, f"[{SEPARATORS}]")).as_py():
        return pa.array([None if text is None else SPACE.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(texts)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with the file system that Spark finds it on, so that executors write to the same one."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, bits: bool = False) -> DataFrame:
    """Write ``docs(doc_id, text)`` into plane files under ``folder``; returns the manifest.

    The manifest has a row for each file: ``part`` (their order), ``path``,
    ``n_docs``, ``n_ids`` and ``start``, the number of ids in the files before.
    A null text has no ids but the end id.  Null document ids come first;
    repeated ones stand together.  ``folder`` must be reachable from all executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")
    folder = _qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encode = _encoder(definition.value)
        part = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/part-{part:06d}-{uuid.uuid4().hex}.planes"
        system, local = _open(path)
        system.create_dir(os.path.dirname(local), recursive=True)
        with system.open_output_stream(local) as out:
            writer = PlaneWriter(out, bits)
            for batch in chain([first], batches):
                for start in range(0, len(batch), ENCODED_TOGETHER):
                    ids, texts = batch.slice(start, ENCODED_TOGETHER).columns
                    for doc_id, found in zip(ids.to_pylist(), encode(texts)):
                        writer.add(doc_id, found + end)
            writer.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": writer.n_docs, "n_ids": writer.n_ids}])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stage(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files of ``manifest``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            system, local = _open(file["path"])
            with system.open_input_file(local) as source:
                rows, size, start = [], 0, file["start"]
                for doc_id, ids in PlaneReader(source).documents():
                    rows.append((doc_id, start, ids))
                    start += len(ids) // 4
                    size += len(ids)
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    # The manifest is so small that its rows would be put into one task if their number weren't given.
    spread = manifest.select("path", "start").repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    kinds = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "ids"])


def token_digest(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token ids, read the files and return where each document stands in them."""
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = read_token_files(write_token_files(docs, run_dir(spark, "token-ids"), tokenizer_file))
    return rows.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the files written."""
    return token_digest(read_table(spark, data_dir, "documents"))
