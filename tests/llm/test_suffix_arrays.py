"""Induced sorting against sorting all suffixes."""

import random

import numpy as np

from roverlake.llm.suffix_arrays import shares_prefix, suffix_array


def test_sorts_suffixes_and_finds_common_prefixes():
    rng = random.Random(6)
    texts = [b"", b"a", b"aaaa", b"abab" * 9, b"mississippi", b"\xff\x00\xff", b"ab" * 50 + b"\x00" + b"ab" * 50]
    texts += [bytes(rng.choice(b"ab\x00\xffc"[:rng.randrange(1, 6)]) for _ in range(rng.randrange(1, 300))) for _ in range(300)]
    texts += [(w := bytes(rng.randrange(256) for _ in range(60))) + b"x" + w[:55] + b"y" + w]
    for text in texts:
        data = np.frombuffer(text, dtype=np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        rough = suffix_array(data, depth=9)
        assert [text[i:i + 9] for i in rough] == sorted(text[i:i + 9] for i in range(len(text)))
        if len(text) > 1:
            shared = shares_prefix(data, order, 9)
            for a, b in zip(order, order[1:]):
                assert shared[b] == (max(a, b) + 9 <= len(text) and text[a:a + 9] == text[b:b + 9])
