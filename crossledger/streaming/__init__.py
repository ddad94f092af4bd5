"""Jobs that keep stored reports current as integration-log rows arrive."""
