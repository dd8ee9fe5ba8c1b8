import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stockflow.llm.packing import best_fit, pack, pack_documents

from .brute import documents, prose


def test_takes_the_fullest_compatible_bin():
    rng = random.Random(1)
    sizes = [rng.randrange(0, 60) for _ in range(300)]
    sources, clusters = [rng.randrange(4) for _ in sizes], [rng.randrange(80) for _ in sizes]
    bins = best_fit(sizes, sources, clusters, 100, 2)
    held = defaultdict(list)
    for i in sorted(range(300), key=lambda i: -sizes[i]):
        fits = [b for b, there in held.items() if sum(sizes[j] for j in there) + sizes[i] <= 100
                and sum(sizes[j] for j in there) < 100
                and all(clusters[j] != clusters[i] for j in there)
                and sum(sources[j] == sources[i] for j in there) < 2]
        fullest = max((sum(sizes[j] for j in held[b]) for b in fits), default=None)
        chosen = held[bins[i]]
        assert (not chosen) if fullest is None else sum(sizes[j] for j in chosen) == fullest
        chosen.append(i)


def test_whole_documents_are_found_again(spark):
    texts = {i: " ".join(prose(i % 50, 3 * i)) for i in range(1, 120)} | {500: None, 501: "", None: "a b"}
    df = documents(spark, texts).union(documents(spark, {7: "x y z"})).withColumn("cluster", F.lit(1))
    rows = pack_documents(df, 100, 2).collect()
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.n_words
        assert r.first_word == 100 * r.piece and r.n_words <= 100
    assert total == {i: 3 * i for i in range(1, 120)} | {7: 24, 500: 0, 501: 0, None: 2}
    contexts = defaultdict(list)
    for r in rows:
        contexts[r.context_id].append(r)
    for pieces in contexts.values():
        at = 0
        for r in sorted(pieces, key=lambda r: (r.offset, r.n_words)):
            assert r.offset == at
            at += r.n_words
        assert at <= 100
    assert len(contexts) < 1.15 * sum(total.values()) / 100
    assert pack_documents(df.limit(0)).collect() == []


def test_missing_source_and_cluster(spark):
    df = spark.createDataFrame([(i, None, None, 5) for i in range(6)], "doc_id long, source string, cluster long, n_words long")
    found = Counter(r.context_id for r in pack(df, 100, 3).collect())
    assert sorted(found.values()) == [3, 3]


def test_near_copies_never_share_a_context(spark):
    texts = {}
    for i in range(40):
        base = prose(i, 60)
        texts[2 * i], texts[2 * i + 1] = " ".join(base), " ".join([*base[:30], "other", *base[31:]])
    context = {r.doc_id: r.context_id for r in pack_documents(documents(spark, texts), 10_000, 1000).collect()}
    assert all(context[2 * i] != context[2 * i + 1] for i in range(40))
    assert len(set(context.values())) == 2
