"""Token ids in raw binary files, with constant-time access by document key.

Documents are sorted by key and written in shards. A shard is two files:

* ``<name>.ids``: the ids of its documents one after another, little-endian,
  two bytes each if the vocabulary allows it, else four;
* ``<name>.idx``: a minimal perfect hash of its keys (NumPy ``.npz``). The
  bucket of a key names a displacement, the displaced hash is the key's slot, and
  the slot holds a fingerprint of the key and the number of its document, whose
  end in the ``.ids`` file is stored too. A key that the shard lacks is refused by
  its fingerprint, but for one in four thousand million.

Tasks give their files names of their own, and only the files of tasks that
ended well are listed in the manifest, so a task that is run again leaves no
wrong data behind.
"""

from __future__ import annotations

import io
import struct
import uuid

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm.tokenizer import chunker, simplifier, speller

MANIFEST = "part int, shard int, name string, width int, n_docs long, n_tokens long, first_key long, last_key long"
#: Multipliers of the hashes: odd numbers with evenly spread bits (the golden ratio and two from splitmix64).
SPREAD = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
MASK = (1 << 64) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(SPREAD[1])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(SPREAD[2])
    return x ^ (x >> np.uint64(31))


def key_hashes(keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each key and, where a key repeats, of the number of its copy."""
    return _mixed(keys.astype(np.int64).view(np.uint64) + (copies.astype(np.uint64) + np.uint64(1)) * np.uint64(SPREAD[0]))


def _slots(hashes: np.ndarray, moves: np.ndarray, n: int) -> np.ndarray:
    return ((_mixed(hashes + moves.astype(np.uint64) * np.uint64(SPREAD[0])) >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


class KeyIndex:
    """A minimal perfect hash from document keys to document numbers."""

    def __init__(self, moves, prints, entries, ends):
        self.moves, self.prints, self.entries, self.ends = moves, prints, entries, ends

    @classmethod
    def build(cls, hashes: np.ndarray, ends: np.ndarray) -> KeyIndex:
        """Place the fullest buckets first; single keys take the slots that are left."""
        n = len(hashes)
        m = n // 2 + 1
        bucket = (hashes % np.uint64(m)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=m)
        first = np.concatenate([[0], np.cumsum(sizes)])
        moves, entry, taken = np.zeros(m, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
        tries = np.arange(1, 33)
        for b in np.argsort(-sizes, kind="stable"):
            members = order[first[b]:first[b + 1]]
            if len(members) < 2:
                break
            base = 0
            while True:
                slots = _slots(hashes[members][None, :], (base + tries)[:, None], n).astype(np.int64)
                slots.sort(axis=1)
                fits = ~taken[slots].any(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
                if fits.any():
                    moves[b] = base + tries[fits.argmax()]
                    break
                base += len(tries)
            at = _slots(hashes[members], np.full(len(members), moves[b]), n).astype(np.int64)
            taken[at], entry[at] = True, members
        alone = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~taken)
        moves[alone] = -free - 1
        entry[free] = order[first[alone]]
        return cls(moves, (hashes[entry] & np.uint64(0xFFFFFFFF)).astype(np.uint32), entry, ends)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The document number of each key, or -1 for keys that are not here."""
        n = len(self.entries)
        if not n or not len(hashes):
            return np.full(len(hashes), -1)
        move = self.moves[(hashes % np.uint64(len(self.moves))).astype(np.int64)]
        slot = np.where(move < 0, -move - 1, _slots(hashes, np.maximum(move, 0), n).astype(np.int64))
        known = self.prints[slot] == (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return np.where(known, self.entries[slot], -1)

    def bounds(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of these documents start and end in the shard."""
        starts = np.concatenate([[0], self.ends[:-1]])
        return starts[documents], self.ends[documents]


def _copies(keys: np.ndarray) -> np.ndarray:
    """0 for the first of equal neighbours, 1 for the next, and so on."""
    at = np.arange(len(keys))
    return at - np.maximum.accumulate(np.where(np.concatenate([[True], keys[1:] != keys[:-1]]), at, 0)) if len(keys) else at


def storage(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of ``folder`` and the path there; S3 may go by the names that Hadoop gives it."""
    scheme, colon, rest = folder.partition(":")
    return pyarrow.fs.FileSystem.from_uri("s3:" + rest if colon and scheme in ("s3a", "s3n") else folder)


def write_token_files(docs: DataFrame, folder: str, spec: str, end_id: int, key: str = "doc_id",
                      text: str = "text", shard_tokens: int = 1 << 27) -> DataFrame:
    """Encode every text, append ``end_id`` and write shards in ascending order of ``key``.

    ``folder`` is on storage that every machine reaches. Returns the manifest, one
    row a shard, which is also stored in ``folder``. ``key`` is an integer; a null
    or empty text is just its end id, rows without a key are left out, as nothing
    could name them, and rows with equal keys are all kept, side by side.
    """
    def write(batches):
        tokenizer = Tokenizer.from_str(spec)
        kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 > end_id else "<u4")
        ending = np.array([end_id], kind).tobytes()
        chunks, simpler, spelled = chunker(tokenizer), simplifier(tokenizer), speller(tokenizer)
        model = tokenizer.model

        def packed(ids):
            return struct.pack(f"<{len(ids)}{kind.char}", *ids)

        class Encoded(dict):
            def __missing__(self, chunk):
                if (word := spelled(chunk)) is not None:
                    ids = packed([token.id for token in model.tokenize(word)])
                elif (plain := simpler(chunk)) != [chunk]:
                    ids = b"".join(map(self.__getitem__, plain))
                else:
                    ids = packed(tokenizer.encode(chunk, add_special_tokens=False).ids)
                if len(self) < 400_000:
                    self[chunk] = ids
                return ids

        encoded, part, shard = Encoded(), TaskContext.get().partitionId(), 0
        fs, root = storage(folder)
        out, keys, ends, size = None, [], [], 0

        def close():
            out.close()
            at, end = np.array(keys, np.int64), np.array(ends, np.int64) // kind.itemsize
            index = KeyIndex.build(key_hashes(at, _copies(at)), end)
            data = io.BytesIO()
            np.savez(data, keys=at, moves=index.moves, prints=index.prints, entries=index.entries, ends=end)
            with fs.open_output_stream(f"{root}/{name}.idx") as f:
                f.write(data.getbuffer())
            return pd.DataFrame([(part, shard, name, kind.itemsize, len(at), int(end[-1]), int(at[0]), int(at[-1]))],
                                columns=["part", "shard", "name", "width", "n_docs", "n_tokens", "first_key", "last_key"])

        for batch in batches:
            for k, t in zip(batch["key"], batch["text"]):
                if out is None:
                    name = f"{part:06d}-{shard:04d}-{uuid.uuid4().hex}"
                    out, keys, ends, size = fs.open_output_stream(f"{root}/{name}.ids", buffer_size=1 << 20), [], [], 0
                ids = b"".join(map(encoded.__getitem__, chunks(t))) if t else b""
                out.write(ids + ending)
                size += len(ids) + len(ending)
                keys.append(k)
                ends.append(size)
                if size >= shard_tokens * kind.itemsize:
                    yield close()
                    out, shard = None, shard + 1
        if out is not None:
            yield close()

    spark = docs.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    order = [F.col("key"), F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(write, MANIFEST) \
        .write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _stored_index(fs: pyarrow.fs.FileSystem, path: str) -> tuple[np.ndarray, KeyIndex]:
    """The keys of a shard, in the order of its documents, and its index."""
    with fs.open_input_stream(path) as f:
        stored = np.load(io.BytesIO(f.read()))
    return stored["keys"], KeyIndex(*(stored[x] for x in ("moves", "prints", "entries", "ends")))


def _ids_at(file, width: int, start: int, end: int) -> bytes:
    """The ids from ``start`` to ``end`` of a shard, four bytes each."""
    return np.frombuffer(file.read_at(int(end - start) * width, int(start) * width), f"<u{width}").astype("<u4").tobytes()


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Read every document back through the index of its shard.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (binary, little-endian unsigned 32-bit integers).
    """
    def read(batches):
        fs, root = storage(folder)
        for batch in batches:
            for row in batch.itertuples():
                keys, index = _stored_index(fs, f"{root}/{row.name}.idx")
                starts, ends = index.bounds(index.find(key_hashes(keys, _copies(keys))))
                with fs.open_input_file(f"{root}/{row.name}.ids") as f:
                    for i in range(0, len(keys), 1000):
                        s, e = starts[i:i + 1000], ends[i:i + 1000]
                        ids = [_ids_at(f, row.width, a, b) for a, b in zip(s, e)]
                        yield pd.DataFrame({"key": keys[i:i + 1000], "start": row.base + s, "n_tokens": e - s, "ids": ids})

    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    # A number of its own, as a small table would else be read by one task, and all ids with it.
    return shards.repartition(max(1, shards.count()), "name").mapInPandas(read, "key long, start long, n_tokens long, ids binary")


def fetch_documents(manifest: DataFrame, folder: str, wanted: DataFrame, key: str = "doc_id") -> DataFrame:
    """The ids of the documents whose keys are in column ``key`` of ``wanted``.

    Only shards whose range of keys holds a wanted one are opened, and of their ids only
    the wanted documents' are read. Returns ``key``, ``n_tokens`` and ``ids`` as
    :func:`read_token_files` does: a row for each document of a key, none for keys that are
    null or not there, and no more rows for a key that is wanted twice.

    The list of shards goes through the driver: one short row for each ``shard_tokens`` ids or task.
    """
    shards = manifest.select("first_key", "last_key", "name", "width").orderBy("first_key", "last_key").toPandas()
    first, last = shards["first_key"].to_numpy(np.int64), shards["last_key"].to_numpy(np.int64)

    def route(batches):
        for batch in batches:
            keys = batch["key"].to_numpy(np.int64)
            start, end = np.searchsorted(last, keys, "left"), np.searchsorted(first, keys, "right")
            many = np.maximum(end - start, 0)
            ahead = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            yield pd.DataFrame({"shard": np.repeat(start, many) + ahead, "key": np.repeat(keys, many)})

    def look(batches):
        fs, root = storage(folder)
        opened = index = ids = None
        for batch in batches:
            for shard, part in batch.groupby("shard"):
                if shard != opened:
                    if ids:
                        ids.close()
                    name, width = shards.loc[shard, ["name", "width"]]
                    _, index = _stored_index(fs, f"{root}/{name}.idx")
                    opened, ids = shard, fs.open_input_file(f"{root}/{name}.ids")
                keys, copy = part["key"].to_numpy(np.int64), 0
                while len(keys):
                    at = index.find(key_hashes(keys, np.full(len(keys), copy)))
                    keys, at, copy = keys[at >= 0], at[at >= 0], copy + 1
                    for i in range(0, len(keys), 1000):
                        s, e = index.bounds(at[i:i + 1000])
                        yield pd.DataFrame({"key": keys[i:i + 1000], "n_tokens": e - s, "ids": [_ids_at(ids, width, a, b) for a, b in zip(s, e)]})

    keys = wanted.select(F.col(key).cast("long").alias("key")).where("key is not null").distinct()
    return keys.mapInPandas(route, "shard long, key long").repartition("shard").sortWithinPartitions("shard", "key") \
        .mapInPandas(look, "key long, n_tokens long, ids binary")
