import os
import random

import tiktoken

from callqa.llm.bpe import SPLIT_PATTERN, VOCABULARY_FILE, Encoder, Vocabulary, decode_ids, encode_texts, read_ranks


def test_ids_equal_the_tiktoken_library(spark, documents):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    texts = ["".join(draw.choice("aab \n\t'sétthe12.,!　\x85漢\U0001f600") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    texts += ["", " ", "x" * 3000 + " " * 700, "ab" * 9000, "<|endoftext|>", "漢" * 400, "same", "same"]
    table = documents([(i, t) for i, t in enumerate(texts)]).withColumnRenamed("lang", "token_ids")
    rows = {r["doc_id"]: r for r in decode_ids(encode_texts(table)).collect()}
    assert [rows[i]["token_ids"] for i in range(len(texts))] == [library.encode_ordinary(t) for t in texts]
    assert [bytes(rows[i]["decoded"]).decode() for i in range(len(texts))] == texts


def test_null_text_has_no_ids(documents):
    row = decode_ids(encode_texts(documents([(1, None)]))).first()
    assert row["token_ids"] == [] and row["decoded"] == b"" and row["text"] is None
    assert encode_texts(documents([])).count() == 0


def test_long_pieces_follow_the_same_merges():
    """A piece just short of the widest matrix and one beyond it."""
    vocabulary = Vocabulary({bytes([b]): b for b in range(256)} | {b"ab": 256, b"ba": 257, b"aba": 258, b"abab": 259})
    short, long = (Encoder(vocabulary, r".+")(["ab" * n])[0].tolist() for n in (100, 200))
    assert short == [259] * 50 and long == [259] * 100
