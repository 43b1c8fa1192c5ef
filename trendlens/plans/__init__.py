"""End-to-end jobs chaining the operators, and runners that read a folder of input tables."""
