"""How the tokens of two tokenizers lie over the same text.

Both tokenizers cut a text's bytes in their own places.  Bytes where tokens of
both end split the text into groups, and each pair of overlapping tokens is a
link.  The work is done on Arrow arrays: token lists are flattened, cumulative
sums of token lengths give each token's end, and a join of the two tokenizers'
ends yields one row per link.

A corpus repeats most words.  Texts are therefore cut into parts that no token
of either tokenizer crosses, and each block of documents aligns its distinct
parts once.  Blocks count their own links; Spark adds the counts up and hands
every block those of its own links, so nothing that grows with the corpus is
broadcast.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadloom.llm.tables import FEW_ROWS_AT_ONCE, stored
from leadloom.llm.textarrays import Texts, chunks, per_text

#: Bytes of text whose distinct parts are aligned together.
BLOCK_BYTES = 4 << 20
#: Parts given to a tokenizer in one call; its answers hold far more than the ids.
_AT_ONCE = 5_000

#: White space with the letters and digits, or the other characters, that follow it.  An apostrophe keeps the
#: letters after it, as a tokenizer may take "'s" for one token.
_PARTS = re.compile(r"\s*(?:[^\W_]+(?:'[^\W_]+)*|(?:[^\s\w]|_)+(?:(?<=')[^\W_]+(?:'[^\W_]+)*)?)|\s+")
_PROBES = (" It's  a\n\ntest, isn't it?", " x_1 'tis ''s 12th\t(a.b)  ", " Über l'été: 50% !")
_GUARD = "\n"

_BLOCK = ("block long, doc_id array<{doc_id}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, part_counts binary, parts binary, link_counts binary, links binary, "
          "a array<int>, b array<int>, n array<long>")


def _byte_level() -> dict[str, int]:
    """Byte behind each character of a byte-level vocabulary: printable ones stand for themselves, others follow from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenizerPair:
    """Tokenizer A (byte-level, a ``tokenizer.json`` text) and B (a sentencepiece model's bytes)."""

    def __init__(self, a: str, b: bytes) -> None:
        # Each task has one core; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=b)
        known, vocabulary = _byte_level(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(known[c] for c in token) if all(c in known for c in token) else token.encode()
        self.b_bytes, unsafe = [], []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            if self.b.is_byte(i):
                self.b_bytes.append(bytes([int(piece[3:5], 16)]))
                continue
            self.b_bytes.append(piece.replace("▁", " ").encode())
            if not (self.b.is_control(i) or self.b.is_unknown(i)):
                cuts = [m.start() for m in _PARTS.finditer(piece.replace("▁", " "))][1:]
                unsafe += [piece[c - 1:c + 1] for c in cuts]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t], np.int64) for t in (self.a_bytes, self.b_bytes))
        # Texts with a character that lets a token of B cross a cut stay in one part.
        rare = [[c for c in pair if not " " <= c <= "~"] for pair in unsafe]
        self.whole = None
        if all(rare):
            self.whole = re.compile(f"[{re.escape(''.join(sorted({c for r in rare for c in r})))}]") if rare else re.compile(r"(?!)")
        probes = [_PARTS.findall(p) for p in _PROBES]
        for encode in (self._encode_a, self._encode_b):
            if [i for x in encode(list(_PROBES)) for i in x] != [i for p in probes for x in encode(p) for i in x]:
                self.whole = None

    def _encode_a(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]

    def _encode_b(self, parts: list[str]) -> list[list[int]]:
        """B puts a space before every input; a line feed, which no piece joins, parts it from ours."""
        skip = len(self.b.encode(_GUARD))
        return [ids[skip:] for ids in self.b.encode([_GUARD + p for p in parts], num_threads=1)]

    def split(self, text: str) -> list[str]:
        """Parts of space + text that both tokenizers encode each for itself."""
        text = " " + text
        return [text] if self.whole is None or self.whole.search(text) else _PARTS.findall(text)

    def encode(self, parts: list[str]) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
        """(A's ids, B's ids, whether both give back the part's bytes); parts that differ have no ids."""
        same, found = np.ones(len(parts), bool), ([], [])
        for first in range(0, len(parts), _AT_ONCE):
            some = parts[first:first + _AT_ONCE]
            a, b = self._encode_a(some), self._encode_b(some)
            for i, part in enumerate(some):
                raw = part.encode()
                if b"".join([self.b_bytes[x] for x in b[i]]) != raw or b"".join([self.a_bytes[x] for x in a[i]]) != raw:
                    same[first + i], a[i], b[i] = False, [], []
            for ids, new in zip(found, (a, b), strict=True):
                ids.append(pa.array(new, pa.list_(pa.int32())))
        a, b = (pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks() for ids in found)
        return a, b, same


def _ends(ids: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes from the start of the first part."""
    return np.cumsum(sizes[ids.flatten().to_numpy()])


def _joined(values: pa.Array, counts: np.ndarray, by: str) -> pa.Array:
    """Consecutive ``counts`` of strings joined into one string each."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), by)


def _counts(at: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(at, minlength=n).astype(np.int64)


def align_parts(a: pa.ListArray, b: pa.ListArray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    """Links and groups of parts whose token lists ``a`` and ``b`` cover the same bytes.

    ``link_a`` and ``link_b`` are the linked ids in text order, ``link_part``
    their parts, ``groups`` the number of groups and ``text`` the written
    groups of each part.
    """
    n, a_ends, b_ends = len(a), _ends(a, a_sizes), _ends(b, b_sizes)
    left = pa.table({"end": a_ends, "a": a.flatten(), "part": pc.list_parent_indices(a)})
    right = pa.table({"end": b_ends, "b": b.flatten(), "b_part": pc.list_parent_indices(b)})
    links = left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    # Between two ends lies one token of each: the next that ends, here or further on.
    link_a, link_b = (pc.fill_null_backward(links[c]).combine_chunks() for c in ("a", "b"))
    part = pc.coalesce(links["part"], links["b_part"]).to_numpy()
    common = pc.and_(pc.is_valid(links["a"]), pc.is_valid(links["b"])).to_numpy()
    cut = links["end"].to_numpy()[common]
    written = pc.binary_join_element_wise(
        *(_joined(pc.cast(x.flatten(), pa.string()), _counts(np.searchsorted(cut, ends), len(cut)), ",")
          for x, ends in ((a, a_ends), (b, b_ends))), "|")
    groups = _counts(part[common], n)
    return {"link_a": link_a, "link_b": link_b, "link_part": part, "groups": groups, "text": _joined(written, groups, ";")}


def _block(texts: Texts, pair: TokenizerPair) -> dict[str, object]:
    raw, bounds = texts.data.tobytes(), texts.offsets.tolist()
    index: dict[str, int] = {}
    docs = []
    for start, end in zip(bounds, bounds[1:], strict=False):
        found = pair.split(raw[start:end].decode("utf-8", "replace")) if end > start else []
        docs.append(np.fromiter((index.setdefault(p, len(index)) for p in found), np.uint32, len(found)))
    a, b, same = pair.encode(list(index))
    docs = [d if same[d].all() else d[:0] for d in docs]
    sizes = np.array([len(d) for d in docs], np.int64)
    parts = np.concatenate([*docs, np.zeros(0, np.uint32)])
    got = align_parts(a, b, pair.a_sizes, pair.b_sizes)
    link_counts = _counts(got["link_part"], len(index))
    times = _counts(parts, len(index))
    links = pa.table({"a": got["link_a"], "b": got["link_b"], "n": times[got["link_part"]]})
    key = pc.dictionary_encode(pc.add(pc.shift_left(links["a"].cast(pa.int64()), pa.scalar(32, pa.int64())),
                                      links["b"].cast(pa.int64()))).combine_chunks()
    pairs = (links.append_column("pair", key.indices).group_by(["pair", "a", "b"], use_threads=False)
             .aggregate([("n", "sum")]).sort_by("pair"))
    written, offsets = got["text"].to_pylist(), np.concatenate([[0], np.cumsum(sizes)])
    measures = {"n_a": pc.list_value_length(a), "n_b": pc.list_value_length(b), "n_groups": pa.array(got["groups"]),
                "n_links": pa.array(link_counts)}
    return {name: per_text(np.asarray(of)[parts], offsets) for name, of in measures.items()} | {
        "groups_sha256": [hashlib.sha256(";".join([written[p] for p in d]).encode()).hexdigest() if len(d) else "" for d in
                          (d.tolist() for d in docs)],
        "part_counts": sizes.tobytes(), "parts": parts.tobytes(), "link_counts": link_counts.tobytes(),
        "links": key.indices.to_numpy().astype(np.uint32).tobytes(),
        "a": pairs["a"], "b": pairs["b"], "n": pairs["n_sum"]}


def align_tokenizers(documents: DataFrame, tokenizer_a: str, tokenizer_b: str, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per input row: how A's and B's tokens of it overlap and how usual their links are.

    ``tokenizer_a`` is the path of a byte-level ``tokenizer.json`` and gets
    space + text, ``tokenizer_b`` that of a sentencepiece model, which adds the
    space itself.  Strings of special tokens are plain text.  Columns:

    * ``n_a``, ``n_b``: tokens; ``n_groups``: groups between common ends;
      ``n_links``: pairs of overlapping tokens
    * ``count_sum``: sum over the links of how many links of all documents
      have the same two ids
    * ``n_best``: links whose two ids are linked as often as any with B's id
    * ``groups_sha256``: of ``a1,a2|b1;a3|b2``, the ids of each group

    Null and empty texts, and texts whose bytes a tokenizer doesn't give back,
    have no tokens: their numbers are 0 and the hash is ''.  Repeated rows and
    ids are aligned and counted row by row; other columns are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((Path(tokenizer_a).read_text("utf-8"), Path(tokenizer_b).read_bytes()))
    kind = documents.schema[doc_id].dataType.simpleString()

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = TokenizerPair(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in chunks(batch.column(1), BLOCK_BYTES):
                made = {"block": number, "doc_id": batch.column(0).slice(texts.first, texts.n)} | _block(texts, pair)
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v]) if isinstance(v, (int, bytes)) else _one_list(v) for v in made.values()], names=list(made))
                del made
                pa.default_memory_pool().release_unused()

    names = [c.split()[0] for c in _BLOCK.split(", ")]
    ids = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = stored(ids.mapInArrow(blocks_of, _BLOCK.format(doc_id=kind)).select(*names), "aligned-blocks", FEW_ROWS_AT_ONCE)

    own = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "n"))).select("block", "pos", "col.*")
    counts = own.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    usual = (own.join(counts.join(highest, "b"), ["a", "b"])
             .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pos", "count", "highest"))).alias("known")))

    def finish(block: pa.Table) -> pa.Table:
        row = {name: block.column(name)[0] for name in block.schema.names}
        counted = row["known"].values
        count, highest = ((np.zeros(0, np.int64),) * 2 if counted is None else
                          (counted.field(c).to_numpy() for c in ("count", "highest")))
        links = np.frombuffer(row["links"].as_py(), np.uint32)
        in_part, in_doc = (np.concatenate([[0], np.cumsum(np.frombuffer(row[c].as_py(), np.int64))])
                           for c in ("link_counts", "part_counts"))
        parts = np.frombuffer(row["parts"].as_py(), np.uint32)
        sums = [per_text(per_text(x[links], in_part)[parts], in_doc) for x in (count == highest, count)]
        return pa.Table.from_arrays(
            [*(row[c].values for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), *map(pa.array, sums),
             row["groups_sha256"].values],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    # A group is one block.  Batches of a whole partition would grow with the corpus.
    return (blocks.drop("a", "b", "n").join(usual, "block", "left").groupBy("block")
            .applyInArrow(finish, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                  "count_sum long, groups_sha256 string"))


def _one_list(values: object) -> pa.ListArray:
    """A list column of one row."""
    flat = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)
