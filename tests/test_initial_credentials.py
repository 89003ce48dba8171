from staffgate.plans.sync import initial_credentials
from tests.conftest import data_dir


def test_reading_the_result_again_neither_hashes_nor_verifies(spark, capsys):
    result = initial_credentials(spark, data_dir("sf0.001"), iterations=1)
    result.explain()
    assert "EvalPython" not in capsys.readouterr().out
    assert result.count() > 0 and result.where("not verifies or verifies is null").count() == 0
