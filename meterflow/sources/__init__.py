"""Readers and writers: tables, delivered files (gzip, SOAP, XML, CSV), the raw topic, sinks."""
