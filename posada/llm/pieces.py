"""SentencePiece encoding and decoding with the pieces and scores of a given model."""

from __future__ import annotations

import re
from array import array
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.llm.common import ship

#: Stands for a space inside pieces.
SPACE = "▁"
#: Takes the place of that character where a text itself has it; no piece may hold it.
_LITERAL = "￿"
#: Words whose pieces a task remembers before it starts anew.
REMEMBERED = 400_000
_UNIT = re.compile(r" +[^ ]*")

ship(__name__)


class Vocabulary(NamedTuple):
    """Pieces with their scores by number, and the numbers of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float | None]
    byte_ids: list[int]


def load(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces.

    Control and unknown pieces have no score and are never produced.  A piece may hold spaces
    only at its start, so that texts can be encoded word by word.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(len(pieces))]
    number = {piece: i for i, piece in enumerate(pieces)}
    usable = [piece for piece, out in zip(pieces, special) if not out]
    if any(SPACE in piece.lstrip(SPACE) or _LITERAL in piece for piece in usable):
        raise ValueError(f"{path}: a piece has a space after another character")
    return Vocabulary(pieces, [None if out else model.get_score(i) for i, out in enumerate(special)],
                      [number[f"<0x{byte:02X}>"] for byte in range(256)])


class Encoder:
    """Encodes texts with one automaton over all pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.remembered, self.data = vocabulary, {}, _bytes(vocabulary)
        self.automaton = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(zip(vocabulary.pieces, vocabulary.scores)):
            if score is not None:
                self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.byte_score = min((s for s in vocabulary.scores if s is not None), default=0.0) - 10

    def word(self, unit: str) -> list[int]:
        """The pieces of best total score for a word with the spaces before it.

        The automaton reports every piece by its end, longest first, as it follows its output links.
        Each one may improve the best score of the place where it ends; all places before are final by
        then.  A character can always be written as bytes, at a score below every piece's.
        """
        text = unit.replace(SPACE, _LITERAL).replace(" ", SPACE)
        best, steps = [0.0], [(0, None)]

        def reach(place: int) -> None:
            while len(best) <= place:
                best.append(best[-1] + self.byte_score)
                steps.append((1, None))

        for end, (length, score, piece) in self.automaton.iter(text):
            reach(end + 1)
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], steps[end + 1] = total, (length, piece)
        reach(len(text))
        found, place = [], len(text)
        while place:
            length, piece = steps[place]
            if piece is None:
                data = unit[place - 1].encode("utf-8", "surrogatepass")
                found.extend(self.vocabulary.byte_ids[byte] for byte in reversed(data))
            else:
                found.append(piece)
            place -= length
        return found[::-1]

    def encode(self, text: str | None) -> array:
        """Piece numbers of a whole text, to which one space is put in front; none for null or empty."""
        return self.encoded(text)[0]

    def encoded(self, text: str | None) -> tuple[array, bool]:
        """The same, and whether the pieces of every word are known to give that word again."""
        found, exact, remembered = array("i"), True, self.remembered
        for unit in _UNIT.findall(f" {text}") if text else ():
            known = remembered.get(unit)
            if known is None:
                if len(remembered) >= REMEMBERED:
                    remembered.clear()
                ids = self.word(unit)
                known = array("i", ids), b"".join(map(self.data.__getitem__, ids)) == unit.encode("utf-8", "surrogatepass")
                if len(unit) < 64:
                    remembered[unit] = known
            found += known[0]
            exact = exact and known[1]
        return found, exact


def _bytes(vocabulary: Vocabulary) -> list[bytes]:
    """What each piece stands for."""
    data = [b"" if score is None else piece.replace(SPACE, " ").encode() for piece, score in zip(vocabulary.pieces, vocabulary.scores)]
    for byte, i in enumerate(vocabulary.byte_ids):
        data[i] = bytes([byte])
    return data


class Decoder:
    """Turns piece numbers back into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.data = _bytes(vocabulary)

    def decode(self, ids) -> str:
        """The text of the pieces without the space in front; bytes that form no character become U+FFFD."""
        return b"".join(map(self.data.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row (doc_id, n_tokens, token_ids, exact) per document.

    ``exact`` tells whether decoding the pieces gives the text again.  Null counts as empty and gives
    no pieces; repeated rows are encoded alike; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def of_batches(batches):
        encoder, decoder = Encoder(Vocabulary(*shared.value)), Decoder(Vocabulary(*shared.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t.as_py() or "" for t in part.column("text")]
                found = [encoder.encoded(t) for t in texts]
                sizes = np.array([len(ids) for ids, _ in found], np.int64)
                ids = np.concatenate([np.frombuffer(ids, np.int32) for ids, _ in found])
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                     pa.array([exact or decoder.decode(i) == t for (i, exact), t in zip(found, texts)], pa.bool_())],
                    ["doc_id", "n_tokens", "token_ids", "exact"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("exact", T.BooleanType())])
    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row (doc_id, text) per row of ``encoded`` (doc_id, token_ids); null pieces give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def of_batches(batches):
        decoder = Decoder(Vocabulary(*shared.value))
        for batch in batches:
            texts = pa.array([decoder.decode(i.as_py() or ()) for i in batch.column("token_ids")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    schema = T.StructType([T.StructField("doc_id", encoded.schema["doc_id"].dataType), T.StructField("text", T.StringType())])
    return encoded.select("doc_id", F.col("token_ids")).mapInArrow(of_batches, schema)
