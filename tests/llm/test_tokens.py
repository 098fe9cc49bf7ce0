import random

import numpy as np
import tiktoken

from basketflow.llm import bpe
from tests.llm.frames import odd_documents

PARTS = [" ", "  ", "\n", " \n", "\t", "a", "B'", "'s", "é", "12", "!", "|", "<|endoftext|>", "日本", "x" * 30, "it's"]


def reference():
    v = bpe.Vocabulary(bpe.read_ranks())
    return tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in v.tokens.items()}, special_tokens={}), v


def test_encoding_equals_the_library_and_decodes(spark):
    whole, _ = reference()
    documents = odd_documents(spark)
    ranks = bpe.read_ranks()
    # Chunks of 50 characters send most texts through the stitching path, repeated rows included.
    found = bpe.decode(bpe.encode(documents, ranks, chunk=50, overlap=20), ranks).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted((r.doc_id or 0, r.text or "") for r in documents.collect())
    for r in found:
        assert r.tokens == whole.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert bpe.encode(odd_documents(spark, []), ranks).count() == 0


def test_stitched_boundaries_equal_those_of_the_whole_text():
    whole, v = reference()
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randint(1, 12)))
        chunks = [text[i:i + 12] for i in range(0, len(text), 7)]
        assert bpe.stitch(chunks, [bpe.boundaries(c) for c in chunks], 7, text) == bpe.boundaries(text)
        assert np.frombuffer(v.encode(text), "<i4").tolist() == whole.encode_ordinary(text)
