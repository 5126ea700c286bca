"""Rule proposals and reviews with a stub model that records its prompts."""

from __future__ import annotations

import json

from ledgerspark.operators import rules as K
from ledgerspark.operators.rule_model import ask_for_rules
from ledgerspark.plans import jobs
from tests import bruteforce as BF
from tests.conftest import data_dir

GUIDANCE = "Hairdressers are other spending."  # made up for the test


def stub_model(prompt: str) -> str:
    """Made-up model: proposes every listed name under 其他; reviews return the proposal."""
    if prompt.startswith("Review"):
        return "```json\n" + prompt[prompt.index("{"):] + "\n```"
    names = prompt.split("one per line:\n", 1)[1].split("\n")
    return json.dumps({"其他": {"main_cat": "其他", "keywords": names}}, ensure_ascii=False)


def test_each_name_is_proposed_once_in_bounded_batches(spark):
    root = data_dir("sf0.01")
    merchants = jobs.read_merchants(spark, root)
    replies = ask_for_rules(merchants, stub_model, GUIDANCE, batch_size=50)
    proposals = replies.where("stage = 'propose'").collect()
    seen = []
    for r in proposals:
        seen += json.loads(r.reply)["其他"]["keywords"]
    names = {r.original_name for r in merchants.collect()}
    assert sorted(seen) == sorted(names)
    assert len(proposals) == -(-len(names) // 50)
    reviews = replies.where("stage = 'review'").collect()
    assert {r.batch_id for r in reviews} == {r.batch_id for r in proposals}
    parsed = K.parse_rule_replies(replies).where("stage = 'review'").collect()
    assert all(r.ok for r in parsed)


def test_rebuild_with_model_covers_every_valid_name(spark):
    root = data_dir("sf0.001")
    rules = jobs.rebuild_rules_with_model(spark, root, stub_model, GUIDANCE, batch_size=10).collect()
    keywords = [r.keyword for r in rules]
    assert len(keywords) == len(set(keywords))
    names = {r.original_name for r in jobs.read_merchants(spark, root).collect()}
    for n in names:
        if BF.valid(n, names):
            assert any(k in n for k in keywords)
