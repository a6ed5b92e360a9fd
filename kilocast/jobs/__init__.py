"""End-to-end batch jobs that read input paths and write to an output directory. Run with ``python -m kilocast``.

Each job's ``run`` returns its outputs, keyed by path relative to the output directory. A rerun overwrites those
outputs and leaves other files untouched. Each job deletes its temporary tables on exit.
"""
