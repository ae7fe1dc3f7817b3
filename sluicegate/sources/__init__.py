"""Sources that convert files, broker topics and syslog lines to the common message schema."""
