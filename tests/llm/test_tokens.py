"""Token counts, packing and pieces against the tokenizers' own libraries, on texts made up for the tests."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from sentencepiece import sentencepiece_model_pb2

from vacancy_analytics.llm import packing, pieces, tokens

JSON, MODEL = tokens.vocabulary_path("byte_bpe_50k.json"), tokens.vocabulary_path("piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyzäößéñ çøł日本語Ωжш​ \t\n 0123456789.,!'\"<|>#€🙂"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(60)]
    texts += [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 3000))) for _ in range(30)]
    return texts + ["", None, " ", "   spaces  inside  ", "<|endoftext|> in a text<|endoftext|>", "I'll say it's ▁ done", "x" * 5000, "\x00\x01"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 7 else None, t, 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows * 2, "doc_id long, text string, n_tokens int").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, docs, name):
    path = tokens.vocabulary_path(name)
    if name.endswith(".model"):
        count = lambda t: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t))
    else:
        library = tokenizers.Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    got = tokens.count_tokens(docs, path, limit=100).collect()
    want = [(i if i % 7 else None, len((t or "").encode()), n := count(t or ""), n > 100) for i, t in enumerate(made_up_texts())]
    assert sorted(map(tuple, got), key=repr) == sorted(want * 2, key=repr)


def test_long_texts_are_parted_without_changing_their_ids():
    library = tokenizers.Tokenizer.from_file(JSON)
    encode, may_part = tokens.encoder(JSON)
    assert may_part
    for text in made_up_texts():
        parted = list(tokens.parts(text or "", size=40))
        assert "".join(parted) == (text or "")
        assert np.concatenate(encode(parted)).tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("block_tokens", [500, 2_000_000])
def test_packing_places_every_id_once(docs, block_tokens):
    library = tokenizers.Tokenizer.from_file(JSON)
    rows = packing.pack_documents(docs, JSON, block_tokens=block_tokens).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append(r)
    padded = 0
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at and r["length"] > 0
            at += r["length"]
        assert len({(r["tier"], r["step_group"]) for r in own}) == 1
        padded += at != own[0]["tier"]
        assert at <= 1024
    assert padded <= docs.rdd.getNumPartitions()
    by_doc = defaultdict(int)
    for i, t in enumerate(made_up_texts()):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = {(r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i and r["doc_tokens"] == len(ids)}
        for start, length, crc in cuts:
            assert zlib.crc32(ids[start : start + length]) == crc
        by_doc[i if i % 7 else None] += 2 * len(ids)
    got = defaultdict(int)
    for r in rows:
        got[r["doc_id"]] += r["length"]
    assert got == by_doc


def test_step_groups_hold_one_size_and_like_amounts():
    rng = random.Random(4)
    piece = lambda n: packing.Piece(0, 0, np.zeros(n), n)
    sequences = [(tier, [piece(tier // 2 - k), piece(tier // 2 + k)]) for tier in (1024, 256) for k in rng.choices(range(100), k=64)]
    groups = defaultdict(list)
    for (tier, _), g in zip(sequences, packing.step_groups(sequences)):
        groups[g].append(tier)
    assert all(len(set(tiers)) == 1 and sum(tiers) == packing.STEP_TOKENS for tiers in groups.values())


def test_pieces_round_trip_and_cover_the_text(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = made_up_texts()
    found = pieces.encode_pieces(docs.where("doc_id IS NOT NULL"), MODEL)
    for r in found.withColumn("back", pieces.decode_pieces("ids", MODEL)).collect():
        text = texts[r["doc_id"]] or ""
        data = text.encode()
        assert r["ids"] == library.encode(text)
        assert r["back"] == library.decode(r["ids"])
        assert b"".join(data[a:b] for a, b in zip(r["starts"], r["ends"])) == data
        for i, a, b in zip(r["ids"], r["starts"], r["ends"]):
            if not library.is_byte(i):
                assert data[a:b].decode().replace(" ", "▁") in library.id_to_piece(i)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_normalisation_equals_the_library(rule, squeeze):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=squeeze)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    normalise = pieces.Normaliser(proto.normalizer_spec)
    for text in [t or "" for t in made_up_texts()] + ["ＡＢ ①  ﬁ カﾞ é ", "　 ½ Ⅷ ㈱"]:
        normal, source = normalise(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(source) == len(normal) + 1 and (np.diff(source) >= 0).all()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_ids_of_a_model_with_a_character_map_equal_the_library(rule, tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(sentencepiece.SentencePieceProcessor(model_file=MODEL).serialized_model_proto())
    rules = sentencepiece_model_pb2.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    proto.normalizer_spec.CopyFrom(rules.normalizer_spec)
    path = tmp_path / "mapped.model"
    path.write_bytes(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [t or "" for t in made_up_texts()] + ["ＡＢ ①  ﬁ カﾞ é ", "　 ½ Ⅷ ㈱"]
    for text, (ids, starts, ends) in zip(texts, pieces.PieceCodec(str(path)).encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert (starts[1:] == ends[:-1]).all() and (starts <= ends).all()


def test_long_runs_of_white_space():
    library = tokenizers.Tokenizer.from_file(JSON)
    for text in (" " * 3_000_000, "\n" * 1_200_000 + "a b", "ab " + " \n\t" * 500_000 + "x" + " " * 150_000 + "y"):
        got = np.concatenate([ids for _, ids in tokens.encoded(iter([text]), JSON)])
        assert got.tolist() == library.encode(text, add_special_tokens=False).ids


def test_spans_point_at_what_was_replaced():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=False)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    normal, source = pieces.Normaliser(proto.normalizer_spec)("a ﬁ b".encode())
    assert normal.decode() == "a▁fi▁b"
    assert source.tolist() == [0, 1, 1, 1, 2, 2, 5, 5, 5, 6, 7]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.count_tokens(none, JSON).count() == 0
    assert packing.pack_documents(none, JSON).count() == 0
    assert pieces.encode_pieces(none, MODEL).count() == 0
