"""Blocks of words in the latent space."""

from __future__ import annotations

import numpy as np

from wordloom.llm import latent


def test_a_block_is_the_sum_of_its_words():
    texts = [b" ".join(b"word%d" % (i * n % 97) for i in range(n)) for n in (0, 1, 15, 16, 17, 5000, 0, 33)]
    blocks = latent.blocks_of(texts)
    table = np.random.default_rng(1).integers(-9, 9, (latent.FEATURES, 5)).astype(np.float32)
    ends = [*blocks.begins[1:], len(blocks.columns)]
    want = [table[blocks.columns[a:b]].sum(axis=0) for a, b in zip(blocks.begins, ends)]
    assert len(want) == 1 + 1 + 1 + 2 + 313 + 3
    assert (latent.summed(table, blocks) == np.array(want)).all()
    assert latent.summed(table, latent.blocks_of([b""])).shape == (0, 5)
