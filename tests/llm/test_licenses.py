"""Quoted licences against a plain containment count over all texts and templates."""

import math
import random

from made_up import prose

from rentwise.llm import licenses


def test_hundreds_of_templates_equal_all_pairs(spark):
    """Made-up licences of 5 to 400 words that share clauses; texts quote some of them wrapped, cut or edited."""
    draw = random.Random(6)
    clauses = [prose(k, draw.randint(5, 60)) for k in range(60)]
    templates = [(f"licence{k}", " ".join(draw.sample(clauses, draw.randint(1, 8))) + f" version{k % 40}") for k in range(200)]
    texts = [prose(900, 200), "", None]
    for k in range(0, 200, 9):
        words = templates[k][1].upper().split()
        changed = [w if draw.random() > (k % 4) * 0.05 else "other" for w in words]
        texts.append(f"{prose(k, 30)}\n" + "\n * ".join(" ".join(changed[i:i + 9]) for i in range(0, len(changed), 9)) + f".\n{prose(k + 1, 300)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs, spark.createDataFrame([*templates, ("empty", "..."), ("none", None)], "label string, text string")).collect()
    got = {r["doc_id"]: {q["label"]: round(q["part"], 9) for q in r["quoted"]} for r in found}

    def contained(text):
        words, parts = (text or "").lower().replace(".", " ").replace("*", " ").split(), {}
        for label, template in templates:
            wanted, length = set(template.split()), len(template.split())
            best = max(len(wanted & set(words[i:i + 3 * length])) for i in range(0, len(words) + 1, length))
            if best >= math.ceil(0.9 * len(wanted)):
                parts[label] = round(best / len(wanted), 9)
        return parts

    assert got == {k: contained(text) for k, text in enumerate(texts)}
    assert sum(map(bool, got.values())) > 10
