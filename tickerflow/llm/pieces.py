"""Encoding with SentencePiece byte-pair models by backtracking, and decoding.

A sequence of pieces is what merging by score gives if, and only if, merging the text of
any two neighbours gives just these two again. So a text can be read from left to
right: take the longest piece that starts here and agrees with the one before it, and
step back where none does. A bit for every place keeps failed ones from being tried again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.columns import read_documents
from tickerflow.llm.tokens import chunks, tokenizer_path

SPACE = "▁"


class PieceEncoder:
    """Encodes texts as the model's own library does, remembering the ids of stretches seen before."""

    def __init__(self, path: str, most_known: int = 1_000_000):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        kinds = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                       if not any(kind(i) for kind in kinds)}
        self.ids = {piece: (model.piece_to_id(piece),) for piece in self.scores}
        self.matches = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}  # the next piece that begins a piece
        for piece in self.scores:
            if len(piece) > 1:
                self.matches.add_word(piece, (len(piece) - 1, piece))
                self.shorter[piece] = next(p for n in range(len(piece) - 1, 0, -1) if (p := piece[:n]) in self.scores or n == 1)
        self.matches.make_automaton()
        # No piece holds a space behind another character, so nothing is merged across such places.
        inner = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores)
        self.stretches = re.compile("(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.most_known = most_known
        self.known: dict[str, tuple[int, ...]] = {}
        self.agree = lru_cache(1_000_000)(self._agree)

    def _merged(self, text: str) -> list[str]:
        """Merges neighbours, those of the highest score first and the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max(((self.scores.get(a + b, -float("inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))))
            if score == -float("inf"):
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _agree(self, before: str, piece: str) -> bool:
        """Whether merging the two pieces' text gives these two; ``before`` is empty at the start."""
        return self._merged(before + piece) == ([before, piece] if before else [piece])

    def split(self, text: str) -> list[str]:
        """The pieces of a stretch; a character that is not in the model is a piece of its own."""
        if not text:
            return []
        longest = list(text)
        for end, (back, piece) in self.matches.iter(text):  # longer matches with the same start come later
            longest[end - back] = piece
        failed, stuck = bytearray(len(text) // 8 + 1), False
        found, last, agree, shorter = [], "", self.agree, self.shorter
        at, piece = 0, longest[0]
        while True:
            end = at + len(piece)
            if not (stuck and failed[end >> 3] >> (end & 7) & 1) and agree(last, piece):
                found.append(piece)
                if end == len(text):
                    return found
                last, at, piece = piece, end, longest[end]
            elif piece in shorter:
                piece = shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                stuck = True
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else ""

    def _ids(self, stretch: str) -> tuple[int, ...]:
        """The ids of a stretch; characters outside the model become their bytes."""
        found = [self.ids.get(piece) or tuple(self.model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode())
                 for piece in self.split(stretch)]
        return tuple(chain.from_iterable(found))

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text without begin or end; null is empty."""
        stretches = self.stretches(self.model.normalize(text or ""))
        new = set(stretches).difference(self.known)
        if len(self.known) + len(new) > self.most_known:
            self.known = {}
            new = set(stretches)
        for stretch in new:
            self.known[stretch] = self._ids(stretch)
        return list(chain.from_iterable(map(self.known.__getitem__, stretches)))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and file, so that what it has learnt serves later tasks as well."""
    return PieceEncoder(path)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, the ``ids`` of its whole text, and the text ``decoded`` from them.

    Null and empty texts have no ids and decode to an empty text; repeated rows give
    repeated rows. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in chunks(texts, 2_000_000):
                ids = [encoder.encode(t) for t in texts[a:b]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([encoder.model.decode(i) for i in ids], pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def piece_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, with a digest of the text read back from them."""
    return encode_and_decode(read_documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
