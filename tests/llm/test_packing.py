"""What a worker remembers between texts, which are made up for the test."""

from __future__ import annotations

import numpy as np

from shoplytics.llm import jobs, packing


def test_encoder_remembers_few_chunks_and_gives_the_same_ids():
    with open(jobs.tokenizer_file(), encoding="utf-8") as f:
        encoder = packing.Encoder(f.read())
    text = " ".join(map(str, range(250_000)))
    assert encoder.encode(text) == np.array(encoder.bpe.encode_ordinary(text), dtype="<u4").tobytes()
    assert 0 < len(encoder) <= 200_000
