from contextlib import ExitStack

from pageloom.llm.frames import releasing_shuffles

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_contexts_restore_shuffle_cleanup_setting(spark):
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(releasing_shuffles(spark))
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
        first.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
