"""Read, audit and load manually created CSV uploads.

All jobs take a DataFrame of numbered lines (`file_path`, `line_no`, `line_text`), as returned by
`sources.landing.read_lines` for a folder. No job requires a single task to process an entire file.
"""
