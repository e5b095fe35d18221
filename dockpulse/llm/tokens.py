"""Token ids of whole texts, encoding each distinct piece of text once per process.

The tokenizers used here never let a token span the boundary between a
non-space and the white space after it, or between an ASCII letter and most
ASCII punctuation after it.  A text can therefore be cut there, and the ids of
its pieces joined are the ids of the text.  Pieces repeat far more often than
texts do, so most are looked up.  Texts with white space outside ASCII are
encoded whole, since there the cut could matter, and so are texts where a change
of case makes or breaks a special token.

Most new pieces are plain words, which a byte-level tokenizer neither changes
nor splits before its model sees them.  They go to the model directly, which
takes a third of the time.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

_ENDS = rb"(?=[\t-\r !#$%&*+,./:;=?@|~-])"
_PIECE = re.compile(rb"[\t-\r ]*[A-Za-z]+" + _ENDS + rb"|[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
_FOLDED_PIECE = re.compile(rb"[a-z]+" + _ENDS + rb"|[^\t-\r ]+")
_OTHER_SPACE = re.compile(r"[^\S\t-\r ]")
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")  # letters that have one code point in any normal form
_TRIAL_WORDS = ["a", "Ab", "aBC", "Straße", "ÉÀÿ", "internationalization", "xq" * 40]


def _byte_letters() -> dict[int, str]:
    """The character by which byte-level models know each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(256 + i) for i, byte in enumerate(others)}


class PieceEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str, most_pieces: int = 500_000):
        """``most_pieces`` bounds the lookup table; the first ones stay, since common pieces come early."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._folds = self._encode([" Ab\tC"]) == self._encode(["ab c"])  # case and white space don't matter
        self._special = [x.content.encode() for x in self._tokenizer.get_added_tokens_decoder().values()]
        self._model, self._letters = self._tokenizer.model, _byte_letters()
        self._space = self._letters[ord(" ")]
        trial = [space + word for word in _TRIAL_WORDS for space in ("", " ")[: 1 if self._folds else 2]]
        self._direct = not any(_PLAIN_WORD.fullmatch(x.decode()) for x in self._special) and self._encode(
            trial
        ) == [self._word(word) for word in trial]
        self._most = most_pieces
        self._known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _word(self, word: str) -> bytes:
        """The ids of a plain word, from the model alone."""
        if self._folds:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._letters)
        elif word[0] == " ":
            word = self._space + word[1:]
        return array("I", [token.id for token in self._model.tokenize(word)]).tobytes()

    def _learn(self, pieces: list[bytes]) -> None:
        """Look up pieces that are not known yet."""
        others, known, word, is_plain = [], self._known, self._word, _PLAIN_WORD.fullmatch
        for piece in pieces:
            text = piece.decode()
            if self._direct and is_plain(text):
                known[piece] = word(text)
            else:
                others.append(text)
        for start in range(0, len(others), 2048):  # the tokenizer's own result takes about a kilobyte a piece
            part = others[start : start + 2048]
            self._known.update(zip(map(str.encode, part), self._encode(part)))

    def _pieces(self, text: str) -> list[bytes] | None:
        """The text cut up, or None if it has to be encoded whole."""
        data = text.encode()
        if _OTHER_SPACE.search(text):
            return None
        if not self._folds:
            return _PIECE.findall(data)
        lowered = data.lower()
        if lowered != data and any(data.count(x) != lowered.count(x) for x in self._special):
            return None
        return _FOLDED_PIECE.findall(lowered)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        cut = [self._pieces(text or "") for text in texts]
        new = list(set().union(*filter(None, cut)).difference(self._known))
        self._learn(new)
        out = [
            self._encode([text])[0] if pieces is None else b"".join(map(self._known.__getitem__, pieces))
            for text, pieces in zip(texts, cut)
        ]
        for piece in new[max(0, len(new) - (len(self._known) - self._most)) :]:
            del self._known[piece]
        return out


@lru_cache(maxsize=2)
def encoder(path: str, most_pieces: int = 500_000) -> PieceEncoder:
    """This process's encoder for ``path``, kept between tasks."""
    return PieceEncoder(path, most_pieces)
