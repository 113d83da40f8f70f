import pytest
from pyspark.errors import AnalysisException

from starloom.llm.__main__ import main
from tests.llm.corpus import documents, prose


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    rows = [(1, prose(1, 80)), (2, prose(1, 80)), (3, prose(3, 80, "xb")), (4, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    arguments = ["text_fingerprints", str(tmp_path), f"{tmp_path}/result"]
    main(arguments)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments)
    actual = spark.read.parquet(f"{tmp_path}/result").sort("doc_id").collect()
    assert [row.n_near for row in actual] == [1, 1, 0, 0]
    assert (
        actual[0].fingerprint
        == actual[1].fingerprint
        != actual[3].fingerprint
        == "0" * 16
    )
