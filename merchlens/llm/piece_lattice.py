"""SentencePiece encoding and decoding as joins with the piece table.

Texts are cut into units that no piece crosses.  The corpus's units are encoded
as a table: their substrings of bounded length are exploded and joined with the
pieces, the matches are grouped by unit as a lattice of edges, and a
higher-order aggregate folds the lattice into tokens.  Unigram models take the
best-scored path (Viterbi); BPE models, whose scores are merge ranks, take the
edges in rank order and merge where an edge joins two tokens.

The table holds at most TABLE_UNITS units, the most frequent, so that every task
can have it whole.  Units too rare for it are folded where they are met.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.encoders import MARK, PieceEncoder, TokenizerFile, tokenizer_path
from merchlens.llm.words import IS_SPACE, segment_hashes, slices, text_bytes
from merchlens.session import checkpointed
from merchlens.sources.tables import read_table

SPACE = "\u2581"
#: Most units in the table that every task gets (about 20 bytes each).
TABLE_UNITS = 500_000
#: Distinct units that a task counts before it passes the counts on.
COUNTED = 150_000

#: Carriage returns end pieces such as ");\r", so they count as marks here.
UNIT_SPACE, UNIT_MARK = IS_SPACE.copy(), MARK.copy()
UNIT_SPACE[13], UNIT_MARK[13] = False, True


class PieceTable(NamedTuple):
    """Pieces of a SentencePiece model with ids and scores; ``texts`` has the bytes that each id decodes to."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    texts: list[bytes]
    #: Characters of the longest piece, and the score of a character that is no piece (below every piece).
    longest: int
    unknown: float
    model: str = "bpe"

    @classmethod
    def read(cls, file: TokenizerFile, model: str = "bpe") -> PieceTable:
        """The pieces of a model file; ``model`` is its type, ``bpe`` or ``unigram``."""
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=file.data)
        pieces, byte_ids, texts = {}, [0] * 256, []
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                texts.append(b"")
            else:
                pieces[piece] = (i, library.get_score(i))
                texts.append(piece.replace(SPACE, " ").encode())
        lowest = min((score for _, score in pieces.values()), default=0.0)
        table = cls(pieces, byte_ids, texts, max(map(len, pieces), default=1), lowest - 10, model)
        data, offsets = text_bytes(pa.array([p.replace(SPACE, " ") for p in pieces]))
        if len(table.encoder().pieces(data, offsets)[0]) != len(pieces):
            raise ValueError("the model has pieces that cross words")
        return table

    @property
    def shortest(self) -> int:
        """Characters of the shortest piece that folding looks up."""
        return 2 if self.model == "bpe" else 1

    def encoder(self, known: tuple | None = None) -> PieceEncoder:
        return PieceEncoder(lambda units: [self.fold(u) for u in units], "", UNIT_SPACE, UNIT_MARK, known)

    def ids(self, token: str) -> list[int]:
        """A piece's id, or the ids of the bytes of a character that is no piece."""
        return [self.pieces[token][0]] if token in self.pieces else [self.byte_ids[b] for b in token.encode()]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.texts.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")

    def fold(self, unit: str) -> list[int]:
        """Ids of one unit, as the table's folds give them."""
        unit, size, pieces = unit.replace(" ", SPACE), len(unit), self.pieces
        edges = [
            (-pieces[unit[a:b]][1], a, b)
            for a in range(size) for b in range(a + self.shortest, min(size, a + self.longest) + 1) if unit[a:b] in pieces
        ]
        if self.model == "bpe":
            after = [*range(1, size + 1), size]
            alive = [True] * (size + 1)
            for _, a, b in sorted(edges):
                if alive[a] and after[a] < b and after[after[a]] == b:
                    alive[after[a]] = False
                    after[a] = b
            starts = [a for a in range(size) if alive[a]] + [size]
        else:
            best = [(0.0, [0])]
            for end in range(1, size + 1):
                arriving = [(best[a][0] - cost, [*best[a][1], end]) for cost, a, b in edges if b == end]
                best.append(max([(best[end - 1][0] + self.unknown, [*best[end - 1][1], end]), *arriving]))
            starts = best[-1][1]
        return [i for a, b in zip(starts, starts[1:]) for i in self.ids(unit[a:b])]


def _edges(units: DataFrame, table: PieceTable) -> DataFrame:
    """``unit`` and ``edges``: every piece in it, as start, end, id and score; merging needs none of one character."""
    spark = units.sparkSession
    shortest = table.shortest
    known = spark.createDataFrame([(p, *found) for p, found in table.pieces.items() if len(p) >= shortest], "piece string, id int, score double")
    size = F.char_length("unit")
    starts = units.where(size >= shortest).withColumn("start", F.explode(F.sequence(F.lit(1), size - shortest + 1)))
    spans = starts.withColumn("length", F.explode(F.sequence(F.lit(shortest), F.least(F.lit(table.longest), size - F.col("start") + 1))))
    # The piece table is the model's vocabulary, tens of thousands of rows at any corpus size.
    matched = spans.withColumn("piece", F.substring("unit", F.col("start"), F.col("length"))).join(F.broadcast(known), "piece")
    edge = F.struct((-F.col("score")).alias("rank"), "start", (F.col("start") + F.col("length")).alias("end"), "id")
    return matched.groupBy("unit").agg(F.sort_array(F.collect_list(edge)).alias("edges"))


def _merge_fold() -> Column:
    """Token starts after merging in rank order; equal ranks merge from the left."""

    def merge(starts: Column, edge: Column) -> Column:
        at = F.array_position(starts, edge["start"]).cast("int")
        joins = (at > 0) & (F.get(starts, at + 1) == edge["end"])
        return F.when(joins, F.array_remove(starts, F.get(starts, at))).otherwise(starts)

    return F.aggregate("edges", F.sequence(F.lit(1), F.char_length("unit") + 1), merge)


def _viterbi_fold(unknown: float) -> Column:
    """Token starts of the path with the highest summed score, single unknown characters costing ``unknown``."""
    place = "struct<score:double,starts:array<int>>"
    first = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(1)).alias("starts")).cast(place))

    def step(best: Column, end: Column) -> Column:
        arriving = F.filter("edges", lambda e: e["end"] == end)
        paths = F.transform(arriving, lambda e: F.struct(
            (F.get(best, e["start"] - 1)["score"] - e["rank"]).alias("score"),
            F.concat(F.get(best, e["start"] - 1)["starts"], F.array(end)).alias("starts"),
        ).cast(place))
        alone = F.struct(
            (F.get(best, end - 2)["score"] + F.lit(unknown)).alias("score"),
            F.concat(F.get(best, end - 2)["starts"], F.array(end)).alias("starts"),
        ).cast(place)
        return F.concat(best, F.array(F.array_max(F.concat(F.array(alone), paths))))

    ends = F.sequence(F.lit(2), F.char_length("unit") + 1)
    return F.element_at(F.aggregate(ends, first, step), -1)["starts"]


def encode_units(units: DataFrame, table: PieceTable) -> DataFrame:
    """``unit`` and ``tokens`` of every unit that holds a piece of two or more characters.

    A token is a piece's id, or for a character that stays alone its negative
    code point.
    """
    fold = _merge_fold() if table.model == "bpe" else _viterbi_fold(table.unknown)
    folded = _edges(units, table).withColumn("starts", fold)

    def token(start: Column, i: Column) -> Column:
        end = F.get("starts", i + 1)
        edge = F.filter("edges", lambda e: (e["start"] == start) & (e["end"] == end))
        return F.when(end == start + 1, -F.ascii(F.substring("unit", start, F.lit(1)))).otherwise(F.get(edge, F.lit(0))["id"])

    return folded.select("unit", F.transform(F.slice("starts", 1, F.size("starts") - 1), token).alias("tokens"))


def _prefixed(column: pa.Array) -> pa.Array:
    """Texts with the space that the model puts before the first word; empty texts stay empty."""
    column = pc.fill_null(column, "")
    return pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))


def _frequent_units(texts: DataFrame, table: PieceTable) -> DataFrame:
    """``unit`` for the most frequent units of all texts, TABLE_UNITS at most."""

    def count(batches):
        split, seen = table.encoder().pieces, Counter()
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(_prefixed(batch["text"]))
            begins, stops = split(data, offsets)
            hashes, first, counts = np.unique(segment_hashes(data, begins, stops), return_index=True, return_counts=True)
            raw = data.tobytes()
            seen.update(dict(zip([raw[a:b] for a, b in zip(begins[first], stops[first])], counts.tolist())))
            if len(seen) > COUNTED:
                yield from rows(seen)
                seen = Counter()
        yield from rows(seen)

    def rows(seen):
        units = pa.array([u.decode().replace(" ", SPACE) for u in seen], pa.string())
        yield pa.record_batch({"unit": units, "seen": pa.array(list(seen.values()), pa.int64())})

    counted = checkpointed(texts.mapInArrow(count, "unit string, seen long").groupBy("unit").agg(F.sum("seen").alias("seen")))
    # Counts fall into a few thousand levels, each about one hundredth above the last; a level is kept whole or not at all.
    level = F.floor(F.log2("seen") * 64)
    least, held = None, 0
    for row in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > TABLE_UNITS:
            break
        least = row["level"]
    return counted.where(level >= F.lit(least)).select("unit")


def unit_table(texts: DataFrame, table: PieceTable) -> tuple:
    """Hashes, first ids, sizes and ids of the encoded frequent units, ordered by hash."""

    def finish(batches):
        for batch in batches:
            units = pc.replace_substring(batch["unit"], SPACE, " ")
            data, offsets = text_bytes(units)
            ids = [[i for t in tokens for i in ([t] if t >= 0 else table.ids(chr(-t)))] for tokens in batch["tokens"].to_pylist()]
            hashes = segment_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
            yield pa.record_batch({"hash": pa.array(hashes), "ids": pa.array(ids, pa.list_(pa.int32()))})

    found = encode_units(_frequent_units(texts, table), table).mapInArrow(finish, "hash long, ids array<int>").toArrow()
    hashes = found["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    lists = found["ids"].combine_chunks()
    if not len(order):
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)
    sizes = lists.value_lengths().to_numpy()
    first = np.cumsum(sizes) - sizes
    return hashes[order], first[order].astype(np.int32), sizes[order].astype(np.int32), lists.flatten().to_numpy().astype(np.uint32)


def encode_texts(
    docs: DataFrame, table: PieceTable, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False
) -> DataFrame:
    """``doc_id`` and ``ids`` of every row; a null or empty text has no ids.

    ``with_text`` adds ``decoded``, the text that the ids stand for.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(unit_table(own.select("text"), table))

    def encode(batches):
        encoder = table.encoder(known.value)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(_prefixed(batch["text"]))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            out = {"doc_id": batch["doc_id"], "ids": lists}
            if with_text:
                out["decoded"] = pa.array([table.decode(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())
            yield pa.record_batch(out)

    return own.mapInArrow(encode, "doc_id long, ids array<int>" + ", decoded string" * with_text)


def decode_ids(encoded: DataFrame, table: PieceTable, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ids, null for null ids."""

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        return pa.array([None if not ids.is_valid else table.decode(ids.values.tolist()) for ids in column], pa.string())

    return encoded.withColumn("decoded", decoded(F.col(ids_col)))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the digest of the text that they decode to."""
    table = PieceTable.read(TokenizerFile.read(tokenizer_path("piece_bpe_32k.model", tokenizer_dir)))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, table, with_text=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )
