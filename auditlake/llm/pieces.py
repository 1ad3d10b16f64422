"""SentencePiece encoding and decoding as a shortest path through a transducer.

Three small machines are joined: the normaliser writes a space as ``▁`` and puts one
before the text; the pieces read characters and write ids; the byte fallback reads any
other character and writes its bytes.  Composed with an input they form a lattice of
all its segmentations.

A merge-based vocabulary does not rank segmentations by a sum of piece scores.  What
holds instead is that a segmentation is the one merging yields exactly when each two
neighbouring pieces are what merging yields for that pair alone.  So an arc costs
nothing after such a neighbour and infinity after any other, and the tropical shortest
path is the only one with a finite cost.  It equals the SentencePiece library's ids.

No piece continues past a word's end, so a text's path is put together from those of
its words, and each Python worker remembers the words it met lately, from task to task.

Null texts give null ids, empty texts none.  Decoding restores every text exactly, white
space included; null ids give null.  Ids outside the vocabulary raise an error.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value

SPACE = "▁"
#: Words after which a worker's memory is put aside for a new one, and the longest such word.
MOST_WORDS, LONGEST_WORD = 400_000, 60
#: Pairs of neighbouring pieces that a worker remembers.
MOST_PAIRS = 1_000_000


class Vocabulary(NamedTuple):
    """Ids and merge ranks of the pieces, and the first of the 256 byte ids."""

    ids: dict[str, int]
    ranks: dict[str, float]
    first_byte: int


def default_model() -> str:
    """The model file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(model_file: str) -> Vocabulary:
    """Vocabulary of a SentencePiece BPE model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = {model.id_to_piece(i): i for i in plain}
    if any(SPACE in piece.lstrip(SPACE) for piece in ids):
        raise ValueError("a piece of this vocabulary continues past the end of a word")
    return Vocabulary(ids, {model.id_to_piece(i): -model.get_score(i) for i in plain}, model.piece_to_id("<0x00>"))


class Transducer(dict):
    """Paths of words, as the bytes of their 32-bit ids; found when first asked for."""

    def __init__(self, vocabulary: Vocabulary | tuple) -> None:
        super().__init__()
        self.ids, self.ranks, self.first_byte = vocabulary
        self.before: dict[str, bytes] = {}
        #: For each piece, those that may follow it with their ids' bytes; no bytes if they may not.
        self.after: defaultdict[str, dict[str, bytes]] = defaultdict(dict)
        self.formed: dict[str, tuple[list, list] | None] = {}
        self.codes = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        #: Lengths that a piece may have, longest first, by the four characters that follow.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for piece in sorted(self.ids, key=len, reverse=True):
            self.lengths[piece[:4]] = self.lengths.get(piece[:4], ()) + (len(piece),)
        for start, sizes in self.lengths.items():
            shorter = [n for n in (3, 2, 1) if n < len(start) and (n == 1 or start[:n] in self.ids)]
            self.lengths[start] = (*dict.fromkeys(sizes), *shorter)
        # A word ends where a character follows that no piece joins to its last one.
        joined = {a for piece in self.ids for a, b in zip(piece, piece[1:]) if re.match(r"\w\W", a + b)}
        letter = f"[^\\W{re.escape(''.join(joined))}]"
        self.words = re.compile(f"{SPACE}*{letter}+(?!\\w)|{SPACE}+[^{SPACE}\\n]*|[^{SPACE}\\n]+|\\n")

    def edges(self, piece: str) -> tuple[list, list] | None:
        """The first and last parts of a piece while it is merged from characters.

        Each part comes with the rank of the merge that takes it up.  A piece that
        merging does not reach has none.
        """
        if piece not in self.formed:
            parts, firsts, lasts = list(piece), [], []
            while len(parts) > 1:
                rank, k = min((self.ranks.get(a + b, inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == inf:
                    break
                if k == 0:
                    firsts.append((parts[0], rank))
                if k == len(parts) - 2:
                    lasts.append((parts[-1], rank))
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            whole = [(piece, inf)]
            self.formed[piece] = (firsts + whole, lasts + whole) if len(parts) == 1 else None
        return self.formed[piece]

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether the arc of ``piece`` costs nothing after ``before`` ("": a start).

        It does unless some merge across their border comes before both parts
        beside the border are taken up on their own side.
        """
        known = self.edges(piece) is not None
        if known and before:
            lasts, firsts = self.edges(before)[1], self.edges(piece)[0]
            i = j = 0
            while known and i < len(lasts) and j < len(firsts):
                (left, left_rank), (right, right_rank) = lasts[i], firsts[j]
                across = self.ranks.get(left + right, inf)
                known = across == inf or across >= left_rank or across > right_rank
                i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
        return known

    def shortest_path(self, word: str) -> bytes:
        """The 32-bit ids on the path of finite cost through the lattice of ``word``.

        Arcs of infinite cost are never entered, and the longest arc is tried first.  A
        character that no piece has is left by an arc to its bytes.
        """
        codes, lengths, size = self.codes, self.lengths, len(word)
        at, before, path, taken = 0, "", [], []
        arcs = iter(lengths.get(word[:4], (3, 2, 1)))
        while at < size:
            after = self.after[before]
            for length in arcs:
                piece = word[at:at + length]
                code = after.get(piece)
                if code is None:
                    if piece in codes:
                        code = after[piece] = codes[piece] if self.may_follow(before, piece) else b""
                    elif length == 1:
                        code, piece = self.byte_codes(piece), ""
                if code:
                    break
            else:  # no arc leads on from here: take back the last one
                at, before, arcs = taken.pop()
                path.pop()
                continue
            path.append(code)
            taken.append((at, before, arcs))
            at, before = at + length, piece
            arcs = iter(lengths.get(word[at:at + 4], (3, 2, 1)))
        return b"".join(path)

    def byte_codes(self, char: str) -> bytes:
        return np.array([self.first_byte + b for b in char.encode("utf-8", "surrogatepass")], np.int32).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.before.get(word) or self.shortest_path(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.before = dict(self)
                self.clear()
                if sum(map(len, self.after.values())) > MOST_PAIRS:
                    self.after.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))

    def output_bytes(self) -> list[bytes]:
        """What each id writes when the transducer runs backwards."""
        out = [b""] * (max(max(self.ids.values()), self.first_byte + 255) + 1)
        for piece, i in self.ids.items():
            out[i] = piece.replace(SPACE, " ").encode()
        for b in range(256):
            out[self.first_byte + b] = bytes([b])
        return out


def _machine(shipped) -> Transducer:
    """The transducer of a broadcast vocabulary, built once per Python worker.

    It is kept inside the broadcast value, which outlives a task; the module's own variables don't.
    """
    vocabulary, built = shipped.value
    if not built:
        built.append(Transducer(vocabulary))
    return built[0]


def piece_ids(spark: SparkSession, text: str | Column, vocabulary: Vocabulary) -> Column:
    """The ids of a text column as an array."""
    shipped = spark.sparkContext.broadcast((tuple(vocabulary), []))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        machine, ids, ends = _machine(shipped), bytearray(), [0]
        for text in texts:
            ids += machine.encode(text.as_py() or "")
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)), mask=texts.is_null())

    return encode(text)


def piece_text(spark: SparkSession, ids: str | Column, vocabulary: Vocabulary) -> Column:
    """The text of a column of ids."""
    shipped = spark.sparkContext.broadcast(Transducer(vocabulary).output_bytes())

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        # The bytes of all ids stand one after another, so a text is a slice of them.
        written = pa.array(shipped.value, pa.large_binary()).take(rows.values)
        starts, joined = np.frombuffer(written.buffers()[1], np.int64), memoryview(written.buffers()[2] or b"")
        ends, missing = starts[rows.offsets.to_numpy()].tolist(), rows.is_null().to_numpy(zero_copy_only=False)
        return pa.array([None if null else str(joined[a + 1:max(b, a + 1)], "utf-8", "replace")
                         for null, a, b in zip(missing, ends, ends[1:])], pa.string())

    return decode(ids)


ship_by_value(__name__)
