"""End-to-end jobs. Each takes its inputs and an output directory, and returns its main result.

A job writes named tables under its output directory. Rerunning it replaces them and keeps the
previous versions under ``_replaced``. ``gradframe.cli`` exposes the jobs as commands that take
input and output paths.
"""
