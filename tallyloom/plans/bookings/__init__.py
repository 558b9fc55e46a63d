"""Hotel bookings: table ingestion and maintenance, and analyses of stays and guests."""
