import hashlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from balcao.llm import chunked_bpe
from balcao.llm.text import slices
from tests.llm.rows import ODD_TEXTS, documents, sentence

TEXTS = [
    *ODD_TEXTS,
    "it's a<|endoftext|>b  <|startoftext|> 12345",
    "　 \x85 \x1c é ́x",
    "no" * 3000 + " blank " + "é" * 2000,
    "start " + sentence(1, 30000),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(chunked_bpe.word_tokenizer())


def test_ids_and_decoded_text_equal_those_of_the_whole_text(spark, tokenizer, monkeypatch):
    rows = {r.doc_id: r for r in chunked_bpe.encoding_digests(documents(spark, TEXTS), chunked_bpe.word_tokenizer()).collect()}
    full = {r.doc_id: r for r in chunked_bpe.encode_documents(documents(spark, TEXTS), chunked_bpe.word_tokenizer()).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert full[i].ids == ids and full[i].n_tokens == rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_a_tokenizer_that_keeps_blanks_is_refused():
    with open(chunked_bpe.word_tokenizer().replace("word_bpe_49k", "byte_bpe_50k"), encoding="utf-8") as file:
        definition = file.read()
    with pytest.raises(ValueError):
        chunked_bpe.ChunkCoder(definition)


def test_memory_forgets_what_was_not_asked_for():
    memory = chunked_bpe.Memory(4)
    for i in range(3):
        memory[i] = i
    memory.trim()
    assert 0 in memory
    for i in range(5, 8):
        memory[i] = i
    memory.trim()
    assert 0 in memory and 1 not in memory


def test_new_words_of_a_slice_are_encoded_in_one_call():
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.calls = tokenizer, 0

        def encode(self, words, **options):
            self.calls += 1
            return self.tokenizer.encode(words, **options)

    with open(chunked_bpe.word_tokenizer(), encoding="utf-8") as file:
        coder = chunked_bpe.ChunkCoder(file.read())
    plain, coder.tokenizer = coder.tokenizer, Counted(coder.tokenizer)
    texts = [sentence(1, 3000), "", "one two", sentence(2, 3000)]
    [part] = slices(pa.array(texts))
    assert [i.tolist() for i in coder.encode(part)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert coder.tokenizer.calls == 1
