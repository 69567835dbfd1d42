"""Token ids against the tokenizer itself, and placing against the rule written out."""

import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from casework.llm.packing import SumOfSquares, WordTokenizer


def test_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = random.Random(1)
    texts = [None, "", "it's 'sat ''s 'S DON'T we'll'x", "A<|ENDOFTEXT|>b", "<|endoftext|> a", "x" * 500 + "1" * 300, "É é. —. K İx ΑΣ. a\x1cb\x0bc\x85d"]
    texts += ["".join(r.choice("abZ'.,19 \n\té—漢ST<|>") for _ in range(r.randrange(60))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(path)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in WordTokenizer(path).encode(texts)]
    assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_each_piece_goes_where_the_squares_sum_to_the_least():
    r, length = random.Random(2), 12
    bins, gaps = SumOfSquares(length), {}
    for _ in range(400):
        size = r.choice([1, 2, 3, 5, 7, 11, 12])

        def squares(gap):
            after = Counter(g for g in gaps.values() if g)
            if gap < length:
                after[gap] -= 1
            if gap > size:
                after[gap - size] += 1
            return sum(n * n for n in after.values())

        options = {g for g in gaps.values() if g >= size} | {length}
        best = min(sorted(options), key=squares)
        sequence, offset = bins.place(size)
        assert offset == length - best and gaps.get(sequence, length) == best
        gaps[sequence] = best - size
