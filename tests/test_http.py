"""The default transport: redirects and charsets, answered by a made-up host in the same process."""

from __future__ import annotations

import io
import pickle
import urllib.request
from email.message import Message
from urllib.response import addinfourl

import pytest

from atlaspark.sources.http import UrllibTransport, fetch_one, urllib_transport


class MadeUpHost(urllib.request.HTTPHandler):
    """Answers requests from a table of ``url: (status, headers, body)``."""

    def __init__(self, answers):
        super().__init__()
        self.answers, self.requested = answers, []

    def http_open(self, req):
        self.requested.append(req.full_url)
        status, fields, body = self.answers[req.full_url]
        headers = Message()
        for name, value in fields.items():
            headers[name] = value
        response = addinfourl(io.BytesIO(body), headers, req.full_url, status)
        response.msg = "made up"
        return response


def test_redirects_stay_within_the_allowed_schemes():
    host = MadeUpHost({
        "http://a.test/moved": (302, {"Location": "/here"}, b""),
        "http://a.test/here": (200, {"Content-Type": "application/json"}, b"[1]"),
        "http://a.test/ftp": (302, {"Location": "ftp://a.test/x"}, b""),
        "http://a.test/file": (301, {"Location": "file:///etc/hostname"}, b""),
        "http://a.test/loop": (302, {"Location": "http://a.test/loop"}, b""),
    })
    assert urllib_transport("http://a.test/moved", 1, handlers=[host]) == (200, "application/json", "[1]")
    for path, status in (("ftp", 302), ("file", 301), ("loop", 302)):
        assert urllib_transport(f"http://a.test/{path}", 1, schemes=("http", "file"), handlers=[host])[::2] == (status, "")

    host.requested.clear()
    result = fetch_one("http://a.test/moved", lambda url, timeout: urllib_transport(url, timeout, ("https",), [host]), 1, ("http",))
    assert (result["ok"], result["body"], result["error"]) == (False, "", "http status 302")
    assert host.requested == ["http://a.test/moved"]


@pytest.mark.parametrize("content_type, body, text", [
    ("application/json; charset=ISO-8859-1", "Côte d'Ivoire".encode("latin-1"), "Côte d'Ivoire"),
    ('application/json; charset="utf-16"', "Åland".encode("utf-16"), "Åland"),
    ("application/json", "Åland".encode(), "Åland"),
    ("application/json; charset=unheard-of", "Åland".encode(), "Åland"),
    ("text/plain; charset=base64", b"YQ==", "YQ=="),
    ("application/json", b"\xff[]", "�[]"),
])
def test_bodies_are_read_in_their_declared_charset(content_type, body, text):
    host = MadeUpHost({"http://a.test/": (200, {"Content-Type": content_type}, body), "http://a.test/bad": (404, {"Content-Type": content_type}, body)})
    assert urllib_transport("http://a.test/", 1, handlers=[host]) == (200, content_type, text)
    assert urllib_transport("http://a.test/bad", 1, handlers=[host]) == (404, content_type, text)


def test_one_opener_serves_all_requests(tmp_path, monkeypatch):
    made, build = [], urllib.request.build_opener
    monkeypatch.setattr(urllib.request, "build_opener", lambda *handlers: made.append(build(*handlers)) or made[-1])
    transport = UrllibTransport(("file",))
    for k in range(3):
        (tmp_path / f"{k}.json").write_text(f"[{k}]")
        assert transport(f"file://{tmp_path}/{k}.json", 1)[::2] == (None, f"[{k}]")
    assert len(made) == 1
    assert pickle.loads(pickle.dumps(transport)).opener is None
