"""One-call answers from a folder of raw tables, with nothing stored beforehand.

Every function takes a session and that folder, runs its job over the whole history in scratch space, and
returns the result. The ``sql`` package beside them states the same results in plain SQL, for the tests.
"""
