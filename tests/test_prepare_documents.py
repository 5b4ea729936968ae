import gzip
import json
from gistmill.plans import corpus
from tests.comparing import executed_plan


def test_token_arrays_are_rebuilt_after_join(spark, odd_dir):
    after_join, before_join = executed_plan(
        corpus.prepare_documents(spark, odd_dir)
    ).split("Join")
    assert "split(" in after_join and "array_join(" in before_join
