"""SentencePiece ids of texts and back, for models of the merging (BPE) kind with byte fallback.

The ids are those of the sentencepiece library.  Merging cannot be written as a
sum of piece scores, but it can be solved forward like a Viterbi search: the
pieces of a prefix end in one certain piece, and a piece can follow another
just if merging both texts leaves these two pieces.  So one best last piece is
kept for each prefix.

Texts are cut between bytes that no piece holds side by side.  Distinct parts
are sorted and walked as a trie in depth-first order: each starts from the
states of the prefix that it shares with the part before it.  A state is the
longest end of the prefix that some piece begins with; it names the pieces that
end there.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from deskline.llm.tokens import GROUP_BYTES, KEPT_PARTS, KnownIds, tokenizer_file
from deskline.llm.words import chunks

MARK = "▁"


class PieceCoder:
    """Encodes and decodes texts with one model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(n)]
        self.ids = {model.id_to_piece(i).replace(MARK, " "): i for i in range(n) if not special[i]}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(n) if model.is_byte(i)}
        self.texts = [b""] * n
        for piece, i in self.ids.items():
            self.texts[i] = piece.encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        self.begun = {p[:end] for p in self.ids for end in range(1, len(p) + 1)}
        self.together = np.zeros((256, 256), bool)  # pairs of bytes that a piece or a character may hold
        self.together[:, 0x80:0xC0] = True
        for piece in self.ids:
            data = np.frombuffer(piece.encode(), np.uint8)
            self.together[data[:-1], data[1:]] = True
        self.follows: dict[tuple[str, str], bool] = {}
        self.moves: dict[str, tuple[str, list[str]]] = {}
        self.known = KnownIds(self._solve)

    def _can_follow(self, before: str, piece: str) -> bool:
        """Whether merging ``before + piece`` from single characters leaves these two pieces, or one without ``before``."""
        key = (before, piece)
        if key not in self.follows:
            parts, scores = list(before + piece), self.scores
            while len(parts) > 1:
                best, at = None, 0
                for i in range(len(parts) - 1):
                    score = scores.get(parts[i] + parts[i + 1])
                    if score is not None and (best is None or score > best):
                        best, at = score, i
                if best is None:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if len(self.follows) > KEPT_PARTS:
                self.follows.clear()
            self.follows[key] = parts == ([before, piece] if before else [piece])
        return self.follows[key]

    def _move(self, text: str) -> tuple[str, list[str]]:
        """The state after ``text``, a state and one more character, and the pieces that may end there, longest first."""
        if text not in self.moves:
            if len(self.moves) > KEPT_PARTS:
                self.moves.clear()
            ends = [text[start:] for start in range(len(text))]
            self.moves[text] = (next((e for e in ends if e in self.begun), ""), [e for e in ends if e in self.ids or len(e) == 1])
        return self.moves[text]

    def _piece_ids(self, last: list[str], end: int) -> list[int]:
        """Walk back from ``end`` over the last pieces of its prefixes."""
        out: list[int] = []
        while end:
            piece = last[end]
            found = self.ids.get(piece)
            out += [found] if found is not None else [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return out[::-1]

    def _solve(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part, solved in trie order."""
        texts = [part.decode() for part in parts]
        out = [b""] * len(parts)
        last, states, previous = [""], [""], ""  # last[i]: the last piece of the first i characters
        moves, follows = self.moves, self.follows
        for i in sorted(range(len(texts)), key=texts.__getitem__):
            text = texts[i]
            shared = len(commonprefix((previous, text)))
            del last[shared + 1:], states[shared + 1:]
            state = states[-1]
            for end in range(shared + 1, len(text) + 1):
                key = state + text[end - 1]
                state, pieces = moves.get(key) or self._move(key)
                for piece in pieces:
                    before = last[end - len(piece)]
                    follow = follows.get((before, piece))
                    if follow or follow is None and self._can_follow(before, piece):
                        last.append(piece)
                        break
                states.append(state)
            out[i] = array("I", self._piece_ids(last, len(text))).tobytes()
            previous = text
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit bytes; a missing or empty text has none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text, with new parts solved together."""
        encoded = [b" " + t.replace(MARK, " ").encode() if t else b"" for t in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        if not len(data):
            return encoded
        begins = np.cumsum([0, *map(len, encoded)])
        cut = np.append(True, ~self.together[data[:-1], data[1:]])
        cut[begins[begins < len(data)]] = True
        starts = np.flatnonzero(cut)
        ids, bounds = self.known.look_up(data, starts, np.append(starts[1:], len(data)))
        cuts = 4 * bounds[np.searchsorted(starts, begins)]
        whole = ids.tobytes()
        return [whole[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts first."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(1)
def piece_coder(path: str) -> PieceCoder:
    """One coder for all tasks that a process runs, so that each finds the parts that earlier ones have met."""
    return PieceCoder(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids``, little-endian unsigned 32-bit, of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Null
    and empty texts have no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in chunks(texts, GROUP_BYTES):
                ids = coder.encode_all(texts[part])
                yield pa.record_batch([batch["doc_id"].slice(part.start, len(ids)), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)
        for batch in batches:
            texts = [coder.decode(np.frombuffer(ids, "<u4")) for ids in batch["ids"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many ids it has, their CRC-32, and length and digest of the text decoded from them."""
    model = tokenizer_file(name="piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return decode_documents(encode_documents(docs, model), model).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_ids"), F.crc32("ids").alias("ids_crc32"),
        F.length("text").cast("long").alias("decoded_chars"), F.sha2("text", 256).alias("decoded_sha256"))
