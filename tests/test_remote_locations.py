"""Test jobs on paths that require a Hadoop file system, using ViewFS so no server is needed."""

from arbordex.cli import main
from arbordex.storage.store import Store
from tests.helpers import read_csv_files, settings
from tests.worked_example import REPORT


def test_jobs_run_on_viewfs(spark, tmp_path, deliveries, vocabulary_file):
    base_uri = "viewfs://jobs/data"
    source_uri = f"{base_uri}/deliveries"
    vocabulary_uri = f"{base_uri}/vocabulary.csv.gz"
    with settings(spark, {"fs.viewfs.mounttable.jobs.link./data": tmp_path.as_uri()}):
        main(["annotate", source_uri, vocabulary_uri])
        main(["report", f"{source_uri}.msh", vocabulary_uri])
        main(["annotate-resumable", source_uri, vocabulary_uri, f"{base_uri}/store"])
        main(["profile", source_uri, f"{base_uri}/store"])
        store = Store(spark, f"{base_uri}/store")
        assert store.read("annotations").count() == 43
        assert not store.read("structure_profile").isEmpty()
    assert list(read_csv_files(f"{deliveries}.msh.A11").values()) == [REPORT]
