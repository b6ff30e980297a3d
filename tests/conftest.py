import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))



@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root.parent / "odd") if not (data_root / "odd").exists() else str(data_root / "odd")


@pytest.fixture(scope="session")
def spark():
    from leadflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="leadflow-tests-")
    s = build_session(
        "leadflow-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": scratch,
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
