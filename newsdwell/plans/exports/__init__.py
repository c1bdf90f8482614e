"""The nightly export of events, content and users to a recommendation partner."""
