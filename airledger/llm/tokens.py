"""Token ids of whole texts, computed inside tasks by the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from airledger.llm.common import release_memory

#: Marks that end many words, and the first letter that libraries may not agree to be one.
MARKS, LATER_LETTERS = ".,;:!?", "\u0530"
#: How a byte-level vocabulary writes a space.
SPACE = "\u0120"

#: Words whose ids a task remembers before it keeps only those in use; about 40 MB.
REMEMBERED_WORDS = 150_000
#: New words encoded as one text.
JOINED_WORDS = 64

#: A space before a visible character always begins a new pre-token of a
#: byte-level tokenizer, so ids on its two sides do not depend on each other.
SAFE_SPACE = re.compile(r" (?=[^\s\u180e])")
UNSAFE_SPACE = re.compile(r" [\s\u180e]")


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Remembers the ids of each word, with the space before it, because most of a
    text consists of words that a task has already met.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.marks = dict(zip(MARKS, self._ids(list(MARKS)), strict=True))
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[k for token, k in vocabulary.items() if token.startswith(SPACE)]] = True

    def forget(self) -> None:
        """Free the remembered words; to be called when a task ends, since workers live on."""
        self.known = {}
        release_memory()

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encodings]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it.

        Words go through the tokenizer together, which costs less than one by one; the
        tokens that begin with a space then part them. A group that does not part into
        its words, because one holds another space, is encoded word by word.
        """
        groups = [words[k : k + JOINED_WORDS] for k in range(0, len(words), JOINED_WORDS)]
        out: list[bytes] = []
        for group, ids in zip(groups, self._ids([" " + " ".join(group) for group in groups]), strict=True):
            starts = (4 * np.flatnonzero(self.after_space[np.frombuffer(ids, np.uint32)])).tolist()
            if len(starts) == len(group) and not any(" " in word for word in group):
                out += [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
            else:
                out += self._ids([" " + word for word in group])
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text; none for a null or empty text."""
        split = [(text or "").split(" ") for text in texts]
        for k, parts in enumerate(split):
            if "" in parts[1:] or UNSAFE_SPACE.search(texts[k] or ""):
                split[k] = SAFE_SPACE.split(texts[k] or "")
        heads = self._ids([parts.pop(0) for parts in split])
        used = set().union(*split)
        new = list(used.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {word: self.known[word] for word in used.intersection(self.known)}
        # A mark after a letter is a pre-token of its own, so the word before it is encoded once for all marks.
        marked = [word for word in new if word[-1:] in self.marks and word[-2:-1].isalpha() and word[-2] < LATER_LETTERS]
        new = list({*new, *(word[:-1] for word in marked)}.difference(self.known, marked))
        for k in range(0, len(new), 4096):
            self.known.update(zip(new[k : k + 4096], self._word_ids(new[k : k + 4096]), strict=True))
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.marks[word[-1]]
        known = self.known.__getitem__
        return [head + b"".join(map(known, parts)) for head, parts in zip(heads, split, strict=True)]


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's JSON text, which tasks receive with their code.

    ``path`` defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")


@lru_cache(maxsize=2)
def encoder(definition: str) -> TokenEncoder:
    """One encoder per worker process, kept between its tasks.

    It uses one thread, since Spark already runs a task on each core; more threads
    would cost time and memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenEncoder(definition)
