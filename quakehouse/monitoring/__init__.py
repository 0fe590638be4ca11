"""Feed and load monitoring: availability, timeliness, cross-feed agreement and audits."""
