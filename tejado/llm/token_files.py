"""Store token ids as raw binary shards with constant-time access by document.

A shard is a file of little-endian ids, of 16 bits if the vocabulary allows and
else of 32, documents in ascending order of their id, each closed by an end id. Beside it stands an index: a minimal
perfect hash sends each document key to its own slot, and the slot holds a
fingerprint of the key, the offset and the length. The fingerprint tells a key
of another shard or of none from a stored one.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import Encoder, byte_letters, largest_id, special_token, tokenizer_file
from .shared import documents, run_folder, saved
from .stores import open_store

END_ID = 0
# Places a key at each level of the perfect hash: more of them need fewer levels and more space.
SPACE = 2
_MANIFEST = "shard long, name string, n_docs long, n_ids long"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of every key for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def document_keys(ids: np.ndarray) -> np.ndarray:
    """A key for each entry of a sorted column of ids: the id, and its number among equal ids."""
    first = np.r_[True, ids[1:] != ids[:-1]] if len(ids) else np.zeros(0, bool)
    number = np.arange(len(ids)) - np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0)) if len(ids) else ids
    return np.where(number == 0, ids.astype(np.uint64), mixed(ids, 7) + mixed(number, 8))


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of bits that send ``n`` different keys to the slots ``0 .. n - 1``.

    At each level the keys that are left are dealt to ``SPACE`` places a key. A key
    that has a place to itself sets its bit; the others go on to the next level. The
    slot of a key is the number of bits before its own.
    """
    levels = []
    while len(keys):
        places = (mixed(keys, len(levels)) % np.uint64(SPACE * len(keys))).astype(np.int64)
        levels.append(np.bincount(places, minlength=SPACE * len(keys)) == 1)
        keys = keys[~levels[-1][places]]
    return levels


def slots_of(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of every key; one of another key, or 0, for a key that is not stored."""
    found, open_keys, before = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        places = (mixed(keys[open_keys], level) % np.uint64(len(bits))).astype(np.int64)
        here = bits[places]
        ranks = np.cumsum(bits)
        found[open_keys[here]] = before + ranks[places[here]] - 1
        open_keys, before = open_keys[~here], before + int(ranks[-1])
    return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 9) >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=1)
def _encoder(spec: str, end_id: int) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    tokenize = tokenizer.model.tokenize
    letters = {byte: letter for letter, byte in byte_letters().items()}

    def encode(pieces: list[str]) -> list[list[int]]:
        """Merge the pieces with the tokenizer's model; its other steps would only split them again."""
        # no UTF-8 text holds the byte 255
        joined = b"\xff".join(normalize(piece).encode() for piece in pieces)
        shown = joined.decode("latin-1").translate(letters).split(letters[255])
        return [[token.id for token in tokenize(piece)] for piece in shown]

    return Encoder(encode, special_token(spec), [end_id])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the shards; returns their manifest.

    Rows are range-partitioned and sorted by ``doc_id`` (an integer; null first),
    and each partition becomes a shard. A task writes under a name of its own and
    only then reports it, so files of failed or repeated tasks are in no manifest.
    A null text has only the end id. Repeated ids are all stored, in the order of
    their texts' hashes.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        width = "<u2" if largest_id(spec.value) < 1 << 16 else "<u4"
        shard, name = TaskContext.get().partitionId(), f"shard-{uuid.uuid4().hex}"
        ids, sizes, encoder = [], [], _encoder(spec.value, end_id)
        with store.open_output_stream(f"{root}/{name}.ids") as file:
            for batch in batches:
                ids.append(batch.column(0).cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False))
                for array in encoder(batch.column(1).to_pylist()):
                    sizes.append(len(array))
                    file.write(array.astype(width).tobytes())
        if not sizes:
            store.delete_file(f"{root}/{name}.ids")
            return
        ids, sizes = np.concatenate(ids), np.array(sizes)
        keys = document_keys(ids)
        levels = perfect_hash(keys)
        slots = slots_of(keys, levels)
        index = {"bits": np.packbits(np.concatenate(levels)), "levels": np.array(list(map(len, levels))), "ids": ids, "width": np.array(width)}
        for column, values in (("prints", fingerprints(keys)), ("starts", np.cumsum(sizes) - sizes), ("sizes", sizes)):
            index[column] = np.empty_like(values)
            index[column][slots] = values
        np.savez(packed := io.BytesIO(), **index)
        with store.open_output_stream(f"{root}/{name}.index") as file:
            file.write(packed.getvalue())
        yield pa.RecordBatch.from_pydict({"shard": [shard], "name": [name], "n_docs": [len(ids)], "n_ids": [int(sizes.sum())]})

    order = ["doc_id", F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ranged.mapInArrow(write, _MANIFEST), "token-manifest")


class Shard:
    """Keyed access to one shard."""

    def __init__(self, folder: str, name: str):
        store, root = open_store(folder)
        with store.open_input_stream(f"{root}/{name}.index") as file, np.load(io.BytesIO(file.read())) as index:
            self.index = dict(index)
        self.ids, self.file = self.index["ids"], store.open_input_file(f"{root}/{name}.ids")
        ends = np.cumsum(self.index["levels"])
        self.levels = np.split(np.unpackbits(self.index["bits"], count=ends[-1]).astype(bool), ends[:-1])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First position and number of ids of each key; -1 and 0 for an unknown key."""
        slots = slots_of(keys, self.levels)
        known = self.index["prints"][slots] == fingerprints(keys)
        return np.where(known, self.index["starts"][slots], -1), np.where(known, self.index["sizes"][slots], 0)

    def payload(self, start: int, size: int) -> np.ndarray:
        """The ids of a document, as little-endian 32-bit numbers."""
        width = np.dtype(str(self.index["width"]))
        return np.frombuffer(self.file.read_at(width.itemsize * size, width.itemsize * start), width).astype("<u4")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document, by keyed access.

    ``start`` counts the ids of all documents before it, over all shards.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                shard = Shard(folder, name)
                starts, sizes = shard.find(document_keys(shard.ids))
                sums = [zlib.crc32(shard.payload(*place).tobytes()) for place in zip(starts.tolist(), sizes.tolist())]
                null = shard.ids == np.iinfo(np.int64).min
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(shard.ids, mask=null), "start": starts + before, "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())}
                )

    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = manifest.select("name", F.coalesce(before, F.lit(0)).alias("before"))
    spread = placed.repartition(max(1, manifest.count()), "name")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards; per document, where its ids lie and their checksum."""
    folder = run_folder(spark, "token-files")
    return read_token_files(write_token_files(documents(spark, data_dir), folder), folder)
