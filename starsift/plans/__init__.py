"""End-to-end jobs: each takes directory paths, reads its input, and writes output and reports."""
