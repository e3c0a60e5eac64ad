"""Tables that are updated incrementally as readings arrive.

Each stream stores its checkpoint alongside its output tables. Restarting it with the same output
folder resumes from that checkpoint without losing or duplicating rows.
"""
