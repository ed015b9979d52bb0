import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from featureprep.functions import example_proto
from featureprep.functions.crc32c import crc32c, crc32c_many
from featureprep.sources.records import OK, frame, frame_payloads

names = st.text(st.characters(min_codepoint=33, max_codepoint=0x2FF), min_size=1, max_size=8)
f32 = st.floats(width=32, allow_nan=False)
features = st.dictionaries(names, st.one_of(
    st.tuples(st.just("bytes"), st.lists(st.binary(max_size=20), max_size=5)),
    st.tuples(st.just("int"), st.lists(st.integers(-2**63, 2**63 - 1), max_size=5)),
    st.tuples(st.just("float"), st.lists(f32, max_size=5))), max_size=6)


@given(features)
def test_example_round_trip(feats):
    payload = example_proto.encode([(k, kind, vals) for k, (kind, vals) in feats.items()])
    back = example_proto.decode(payload)
    assert set(back) == set(feats)
    for k, (kind, vals) in feats.items():
        assert back[k][0] == kind
        if kind == "float":
            assert [struct.pack("<f", v) for v in back[k][1]] == [struct.pack("<f", v)
                                                                  for v in vals]
        else:
            assert back[k][1] == vals


@given(st.lists(st.binary(max_size=300), max_size=30))
def test_framing_round_trip(payloads):
    data = frame_payloads(payloads)
    starts, lengths, status, bad = frame(data)
    assert status == OK and bad is None
    assert [data[s:s + n] for s, n in zip(starts.tolist(), lengths.tolist())] == payloads


@given(st.lists(st.binary(max_size=200), min_size=1, max_size=20))
def test_vector_crc_equals_scalar(items):
    lens = [len(x) for x in items]
    starts = [sum(lens[:i]) for i in range(len(lens))]
    assert [int(v) for v in crc32c_many(b"".join(items), starts, lens)] == [crc32c(x)
                                                                            for x in items]


tokens = st.lists(st.lists(st.sampled_from(["a", "b", "c", "d", "", "e\n", "B", "é"]),
                           max_size=6).map(lambda x: x or None), min_size=1, max_size=30)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tokens, st.integers(1, 6))
def test_vocabulary_laws(spark, lists, partitions):
    from featureprep.operators.vocabulary import VocabularyEncoder, VocabularyParams

    df = spark.createDataFrame([(i, t) for i, t in enumerate(lists)], "id long, t array<string>")
    model = VocabularyEncoder(["t"], VocabularyParams(num_oov_buckets=1)).fit(
        df.repartition(partitions))
    ids = sorted(r["id"] for r in model.vocabulary.collect())
    assert ids == list(range(len(ids)))
    out = {r["id"]: r["t"] for r in model.transform(df).collect()}
    for i, t in enumerate(lists):
        assert (out[i] is None) == (t is None)
        if t is not None:
            assert len(out[i]) == len(t)
            for tok, code in zip(t, out[i]):
                assert (code == len(ids)) == (tok in ("", "e\n"))
