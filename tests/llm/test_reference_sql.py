"""Jobs with reference SQL return what it returns."""

from __future__ import annotations

import duckdb
import pytest

from deskline.llm import chat_format, exact_dedup, lexical_search, url_filter


def reads_back(spark, folder):
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return chat_format.read_back(chat_format.format_chats(turns)).drop("formatted_chars")


@pytest.mark.parametrize(("job", "sql"), [(exact_dedup.exact_copies, exact_dedup.EXACT_COPIES),
                                          (url_filter.page_verdicts, url_filter.PAGE_VERDICTS),
                                          (lexical_search.benchmark_search, lexical_search.BENCHMARK_SEARCH),
                                          (reads_back, chat_format.CHATS_READ_BACK)])
def test_job_equals_sql(spark, any_dir, job, sql):
    with duckdb.connect() as db:
        for table in ("documents", "pages", "conversations", "benchmark"):
            db.execute(f"create view {table} as select * from '{any_dir}/{table}.parquet'")
        want = sorted(map(str, db.execute(sql).fetchall()))
    assert sorted(str(tuple(r)) for r in job(spark, any_dir).collect()) == want
