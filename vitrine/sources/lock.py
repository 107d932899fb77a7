"""An exclusive lock between processes that share a folder, made of numbered files.

Whoever creates the next number holds the lock. Its owner renews it by creating
further numbers, and gives it up with a last one. If no number has been added for
a while, the owner is gone and anybody may create the next. Files are only
created and read, never changed, so this also works where times of files cannot
be set. An owner that was taken for dead finds a higher number than its own and
must not commit; ``check`` tells.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from py4j.protocol import Py4JJavaError

FREE = "free"


class LockedError(RuntimeError):
    """Another process holds the lock."""


class FolderLock:
    def __init__(self, spark, folder: str, stale_after: dt.timedelta):
        self._jvm, self.folder, self.stale_after = spark.sparkContext._jvm, folder, stale_after
        path = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(path)
        self.owner, self.number = uuid.uuid4().hex, 0
        self._done = threading.Event()

    def _path(self, number: int):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number:012d}")

    def newest(self) -> tuple[int, str, float] | None:
        """(number, owner, age in seconds) of the newest file."""
        files = [s for s in self._fs.listStatus(self._jvm.org.apache.hadoop.fs.Path(self.folder)) if s.getPath().getName().isdigit()]
        if not files:
            return None
        last = max(files, key=lambda s: s.getPath().getName())
        stream = self._fs.open(last.getPath())
        try:
            owner = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        age = self._jvm.java.lang.System.currentTimeMillis() - last.getModificationTime()
        return int(last.getPath().getName()), owner, age / 1000

    def _add(self, number: int, text: str) -> bool:
        """Creates the file of ``number``, unless there is one, and deletes this lock's file before it."""
        try:
            stream = self._fs.create(self._path(number), False)
        except Py4JJavaError:
            return False
        stream.write(bytearray(text.encode()))
        stream.close()
        if self.number:
            self._fs.delete(self._path(self.number), False)
        self.number = number
        return True

    def take(self, seen: tuple[int, str, float] | None) -> None:
        """Takes the lock after the newest file ``seen``, or raises LockedError."""
        if seen and seen[1] != FREE and seen[2] < self.stale_after.total_seconds():
            raise LockedError("a refresh is already running")
        if not self._add((seen[0] if seen else 0) + 1, self.owner):
            raise LockedError("another refresh has just begun")
        self.check()
        self._pulse = threading.Thread(target=self._renew, daemon=True)
        self._pulse.start()

    def _renew(self) -> None:
        while not self._done.wait(self.stale_after.total_seconds() / 6) and self._add(self.number + 1, self.owner):
            pass

    def check(self) -> None:
        """Raises LockedError if another process has taken the lock over."""
        last = self.newest()
        if last is None or last[1] != self.owner:
            raise LockedError("another refresh has taken over")

    def release(self) -> None:
        self._done.set()
        self._pulse.join()
        last = self.newest()
        if last and last[1] == self.owner:
            self._add(self.number + 1, FREE)
