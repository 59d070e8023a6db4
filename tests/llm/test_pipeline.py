"""The documents here are made up for the test, personal data included."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n=60: ". ".join("".join(rng.choice("abcdefghik") for _ in range(rng.randint(2, 9))) for _ in range(n))
    passage = text(30)
    rows = {i: text() for i in range(400)}
    for i in range(0, 400, 5):
        rows[i] = " ".join(w.upper() + "$$$!!" for w in rows[i].split())
    rows[11] = rows[12] = rows[13]
    rows[21] += " " + passage
    rows[31] += " write to jane@example.org"
    docs = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in rows.items()]
    docs += [docs[1], (500, None, None, None, None), (None, rows[41] + " more", "en", "s1", 3)]
    save = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    save(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(i, int(i % 5 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int", "labels")
    save([(1, passage)], "item_id long, text string", "benchmark")
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r for r in mix}
    assert 11 in kept or all(i not in kept for i in (12, 13))
    assert not {12, 13, 21} & set(kept) and not any(i % 5 == 0 for i in kept if i is not None and i < 500)
    assert all("jane@" not in (r.text or "") and (r.text is None or r.n_chars == len(r.text)) for r in mix)
    assert len({(r.doc_id, r.epoch) for r in mix}) == len(mix) and max(r.epoch for r in mix) <= 3
