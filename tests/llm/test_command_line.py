from __future__ import annotations

import pytest

from starwake.llm.__main__ import JOBS, main
from tests.llm.corpus import make_documents


def test_job_writes_output(spark, tmp_path):
    make_documents(spark, ["one", "two", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["shard_manifest", str(tmp_path), str(tmp_path / "out")], spark)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
