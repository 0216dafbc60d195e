"""Streaming jobs over file sources. Each job processes all available files and then stops.

Rerunning a job with the same `root` resumes from its checkpoint. No job uses a watermark, because
deliveries that arrive weeks late must still be included.
"""
