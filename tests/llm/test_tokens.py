import os
import random
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from cinerank.llm import packing
from cinerank.llm.pieces import PieceTransducer, decode_pieces, encode_pieces, model_path, transducer

ALPHABET = "  aabtheinorng▁▁   \n\t.,é日本語😀<s>12 "


def _random_texts(count, seed=1):
    random_ = random.Random(seed)
    return ["".join(random_.choice(ALPHABET) for _ in range(random_.randint(0, 60))) for _ in range(count)]


def test_transducer_writes_the_ids_of_the_model():
    own, model = transducer(model_path()), sentencepiece.SentencePieceProcessor(model_file=model_path())
    for text in [*_random_texts(3000), "a" * 2000, " " * 40 + "a", "the " * 500]:
        ids = np.frombuffer(own.encode(text), np.int32).tolist()
        assert ids == model.encode(text)
        assert own.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [text.replace("▁", " ")]


def test_decoding_leaves_out_unknown_ids_and_marks_broken_characters():
    own = transducer(model_path())
    ids = np.frombuffer(own.encode("日 é"), np.int32).tolist()
    broken = own.bytes[0xE6]
    lists = pa.array([ids, None, [], [None, -1, *ids, 10**6], [broken], ids], pa.list_(pa.int32()))
    assert own.decode(lists).to_pylist() == ["日 é", "", "", "日 é", "\ufffd", "日 é"]
    assert own.decode(lists.slice(1, 3)).to_pylist() == ["", "", "日 é"]


def test_unigram_model_takes_the_most_likely_path():
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.remove_extra_whitespaces = False
    kinds = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    words = [("▁", -3), ("a", -2.5), ("b", -2.75), ("ab", -4), ("▁a", -3.1), ("ba", -4.5), ("aba", -7.3), ("c", -5)]
    for piece, score, kind in [*kinds, *[(p, s, 1) for p, s in words]]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    model = proto.SerializeToString()
    own, expected = PieceTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    random_ = random.Random(2)
    for _ in range(500):
        text = "".join(random_.choice("abc ") for _ in range(12)).strip() or "a"
        assert np.frombuffer(own.encode(text), np.int32).tolist() == expected.encode(text)


def test_pieces_round_trip(odd_docs, no_docs, odd_rows):
    back = decode_pieces(encode_pieces(odd_docs), into="back").collect()
    assert sorted(r.back for r in back) == sorted(text or "" for _, text, _ in odd_rows)
    assert encode_pieces(no_docs).collect() == []


def test_pieces_of_all_documents_fill_sequences(odd_docs, no_docs, odd_rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [(i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]) for i, text, _ in odd_rows]
    pieces = packing.pack_documents(odd_docs.coalesce(1)).collect()
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in expected)
    for p in pieces:
        assert any(p.doc_id == i and p.doc_tokens == len(ids) and p.ids == ids[p.start:p.start + p.length] for i, ids in expected)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
    assert max(by_sequence.values()) <= 2048
    assert sum(size < 2048 for size in by_sequence.values()) <= 1
    assert packing.pack_documents(no_docs).collect() == []


def test_packing_balances_cost():
    random_ = random.Random(3)
    lengths = [random_.randint(1, 1500) for _ in range(2000)]
    costs = {}
    for _, _, size, sequence, _ in packing.pack_lengths(lengths):
        costs[sequence] = costs.get(sequence, 0) + packing.piece_cost(size)
    assert len(costs) == -(-sum(lengths) // 2048)
    full = sorted(costs.values())[1:]
    assert full[-1] < 1.5 * full[0]
