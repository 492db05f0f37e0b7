import re
from pathlib import Path

from wardcast import plans, streaming

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_lists_every_job():
    assert [
        name
        for name in (*plans.__all__, *streaming.__all__)
        if f"`{name}`" not in README
    ] == []


def test_readme_library_example_runs(spark, tmp_path, capsys):
    # Synthetic order data.
    orders = [
        f"{n},{n % 40},shop{n % 3},{n % 7}.5,{'good' if n % 3 else 'poor'}"
        for n in range(300)
    ]
    (tmp_path / "orders.csv").write_text(
        "\n".join(["order_id,customer,shop,price,rating", *orders])
    )
    example = re.findall(r"```python\n(.*?)```", README, re.DOTALL)[-1]
    exec(example.replace("/data/orders", str(tmp_path)), {"spark": spark})
    assert "confusion" in capsys.readouterr().out
