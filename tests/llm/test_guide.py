import re
from pathlib import Path

from wardcast import llm
from wardcast.__main__ import main
from wardcast.llm.__main__ import JOBS


def test_readme_example_runs(spark, small_dir, capsys):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    example = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)[-1]
    exec(example.replace("/data/corpus", small_dir), {"spark": spark})
    assert "sanitised" in capsys.readouterr().out


def test_corpus_job_runs_from_cli(spark, small_dir, capsys):
    main(["license_matches", small_dir], JOBS)
    assert "has_license" in capsys.readouterr().out
