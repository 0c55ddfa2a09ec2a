from loanloom.llm.__main__ import main


def test_cli_writes_job_output(spark, corpus_dir, corpus, tmp_path):
    main(
        [
            "licence_findings",
            "--tables",
            corpus_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(corpus)
