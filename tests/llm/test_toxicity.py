from rows import ODD, documents, prose

from churnwell.llm import toxicity

INSULTS = ["blorkhead", "snivelwart", "grubface"]  # made up for the test


def test_learned_words_are_found_in_new_and_altered_forms(spark):
    texts = [prose(i, 40) + (f" {INSULTS[i % 3]} " + prose(i + 900, 10) if i % 2 else "") for i in range(200)]
    docs = documents(spark, texts + ["you blorkhead and snivelwart", "you blo.rkhead grub-face", prose(7, 50)] + ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(160, 200))
    assert got[200] >= 0.5 and got[201] >= 0.5 > got[202]
    assert all(0 <= got[i] < 0.5 for i in range(203, 203 + len(ODD)))


def test_insults_of_a_rare_language_are_learned():
    other = "zmq vlk prst krk hrd smrt blb trn skrz chrt".split()  # made up, as is the insult below
    toxic = [f"{prose(i, 40)} {INSULTS[i % 3]}" for i in range(396)]
    toxic += [" ".join(other[i:] + ["zhovadilec"] + other[:i]) for i in range(4)]
    clean = [prose(i + 1000, 40) for i in range(300)] + [" ".join(other[i:] + other[:i]) for i in range(10)]
    model = toxicity.learn(*([text.encode() for text in texts] for texts in (clean, toxic)))
    bad, good = toxicity.chances([" ".join(["krk", "zhovadilec", *other]), " ".join(["krk", *other])], model)
    assert bad >= 0.5 > good


def test_without_examples_nothing_is_toxic(spark):
    docs = documents(spark, ["a b c"])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.clean(docs, model).count() == 1
    assert toxicity.score(documents(spark, []), model).count() == 0
