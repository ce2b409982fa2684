"""The warehouse's jobs and reports, one package per layer or subject.

Each package has a ``queries`` module of ready-to-run functions that take a session and a folder
of raw feeds, and ``.sql`` files that state independently what those functions must return.
"""
