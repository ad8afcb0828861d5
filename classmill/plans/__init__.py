"""End-to-end jobs that compose operators, models and sinks to turn input paths or tables into stored output."""
