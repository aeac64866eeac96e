"""Files that tasks write themselves."""

import pytest

from tiffin.llm.files import create_file, open_file


def test_an_interrupted_write_shows_nothing_and_its_retry_succeeds(tmp_path):
    path = tmp_path / "new folder" / "part.bin"
    with pytest.raises(InterruptedError), create_file(f"file:{path}") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not path.exists()

    for _ in range(2):
        with create_file(f"file://{path}") as stream:
            stream.write(b"whole")
    with open_file(str(path)) as stream:
        assert stream.read() == b"whole"
