"""Test helpers for building real git repositories with synthetic content and authors."""

import os
import re
import subprocess
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

_GIT_ENV = os.environ | {"GIT_CONFIG_NOSYSTEM": "1", "GIT_CONFIG_GLOBAL": os.devnull}


def git(folder: Path, *args: str, data: bytes | None = None) -> bytes:
    command = ["git", "-C", str(folder), *args]
    return subprocess.run(
        command, input=data, env=_GIT_ENV, check=True, capture_output=True
    ).stdout


@contextmanager
def git_commands_started(trace: Path) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the git commands this process ran in the block."""
    commands = []
    trace.write_text("")
    with patch.dict(os.environ, GIT_TRACE=str(trace)):
        yield commands
    commands += re.findall(
        r"trace: built-in: git (\S+)", trace.read_text(errors="replace")
    )


class Repository:
    """A bare repository whose commits are specified as full snapshots."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()
        git(folder, "init", "--bare", "--initial-branch=main")

    def _store(self, object_type: str, content: bytes) -> str:
        options = ["-w", "--literally", "--stdin", "-t", object_type]
        return git(self.folder, "hash-object", *options, data=content).decode().strip()

    def commit(
        self, message: bytes, files: dict[str, bytes], *parents: str, branch="main"
    ) -> str:
        tree_entries = "".join(
            f"100644 blob {self._store('blob', content)}\t{name}\0"
            for name, content in files.items()
        )
        tree = (
            git(self.folder, "mktree", "-z", data=tree_entries.encode())
            .decode()
            .strip()
        )
        headers = [
            f"tree {tree}",
            *(f"parent {parent}" for parent in parents),
            "author Zoë Example <author@example.com> 1000 +0000",
            "committer Robot <robot@example.com> 1577836800 +0530",
        ]
        commit_hash = self._store(
            "commit", "\n".join(headers).encode() + b"\n\n" + message
        )
        git(self.folder, "update-ref", f"refs/heads/{branch}", commit_hash)
        return commit_hash

    def bundle(self, *revisions: str) -> bytes:
        return git(self.folder, "bundle", "create", "-", *(revisions or ["--all"]))
