"""DataFrame-to-DataFrame operators for hourly multi-site panels."""
