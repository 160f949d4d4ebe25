"""What a worker keeps of the words that it has encoded."""

from __future__ import annotations

import os
import sys

from geonest.llm.token_output import TOKENIZER_FILE, WordEncoder


def test_remembered_words_stay_small():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        encode = WordEncoder(file.read())
    # Made-up words, all different, as names and numbers of a large collection are.
    for start in range(0, 500_000, 20_000):
        encode([" ".join(f"w{i:x}" for i in range(start, start + 20_000))])
    held = sys.getsizeof(encode.known) + sum(sys.getsizeof(w) + sys.getsizeof(i) for w, i in encode.known.items())
    assert held < 50_000_000


def test_words_of_many_documents_are_encoded_together_and_frequent_ones_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        encode = WordEncoder(file.read())
    monkeypatch.setattr("geonest.llm.token_output.REMEMBERED", 5000)
    asked = []
    remember = encode._remember
    monkeypatch.setattr(encode, "_remember", lambda words: asked.append(set(words)) or remember(words))
    # Made-up words: one in all texts, the others in one text each.
    letters = "abcdefghij"
    for start in range(0, 20_000, 2000):
        encode(["common " + " ".join("q" + "".join(letters[int(c)] for c in str(i)) for i in range(start, start + 2000))])
    assert sum("common" in words for words in asked) == 1
    assert len(encode.known) < 9000
