"""Encoding texts through the word cache. The texts are made up for the tests."""

from __future__ import annotations

import random
from array import array

from tokenizers import Tokenizer

from billtide.llm import jobs, tokens


class Counted:
    """A tokenizer that notes how many parts each call gets."""

    def __init__(self, file: str) -> None:
        self._tokenizer = Tokenizer.from_file(file)
        self.sizes: list[int] = []

    def encode_batch_fast(self, parts, **options):
        self.sizes.append(len(parts))
        return self._tokenizer.encode_batch_fast(parts, **options)


def test_many_new_words_are_encoded_in_portions():
    encoder = tokens.TextEncoder(jobs.default_tokenizer())
    encoder._tokenizer = counted = Counted(jobs.default_tokenizer())
    texts = [" ".join(f"w{at}x{word}, no{word}\nyes." for word in range(300)) for at in range(5)]
    whole = Tokenizer.from_file(jobs.default_tokenizer())
    assert encoder.encode(texts) == [array("I", whole.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert sum(counted.sizes) > 1_500 and max(counted.sizes) <= 512


def test_new_words_of_letters_are_only_merged():
    encoder = tokens.TextEncoder(jobs.default_tokenizer())
    encoder._tokenizer = counted = Counted(jobs.default_tokenizer())
    whole = Tokenizer.from_file(jobs.default_tokenizer())
    words = [f"{a}{b}ut{c}é{a}" for a in "klmßñ" for b in "aeiouè" for c in "rstжλ語"]
    texts = [" ".join(words), ", ".join(word.title() for word in words), ".\n".join(word.upper() for word in words)]
    assert encoder.encode(texts) == [array("I", whole.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert sum(counted.sizes) <= 5


def test_cut_texts_have_the_ids_of_whole_texts():
    encoder = tokens.TextEncoder(jobs.default_tokenizer())
    whole = Tokenizer.from_file(jobs.default_tokenizer())
    draw = random.Random(5)
    signs = [*"aZé語7½_.,'!|#-", "'s", "'re", " ", " ", "  ", "\n", "\n", "\n\n", "\r\n", "\t", " ", " ", "\x1c", "the", "é", "🙂", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, [8] * (len(signs) - 1) + [1], k=draw.randint(1, 30))) for _ in range(4_000)]
    assert encoder.encode(texts) == [array("I", whole.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
