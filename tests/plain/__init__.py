"""Brute-force Python reference implementations of each job. They share no code with the library.

``ReferenceJobs(folder).<job>()`` returns the expected rows as tuples in the job's column order.
"""

from tests.plain.frames import FrameJobs
from tests.plain.sound import SoundJobs


class ReferenceJobs(SoundJobs, FrameJobs):
    pass
