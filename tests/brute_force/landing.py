"""Reference implementations that parse raw payloads into bronze records in plain Python."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta, timezone
from functools import cache
from xml.etree import ElementTree

import pandas as pd

from tests.brute_force.common import (
    find_descendants,
    get_path,
    parse_iso_date,
    labels,
    as_list,
    number,
    parse_html,
    parse_json,
    payloads,
    select_fields,
    get_base_url,
    text_of,
    as_int,
)

LOCAL_TZ = timezone(timedelta(hours=5))
ACT_TYPES = ("постановление", "приказ", "закон", "кодекс")
GENITIVE_MONTHS = (
    "января февраля марта апреля мая июня июля августа сентября октября ноября декабря"
).split()


def land_local_prices(folder):
    for payload in payloads(folder, "chart"):
        chart = parse_json(payload["body"])
        times, *series = (as_list(get_path(chart, key)) for key in "tohlcv")
        if get_path(chart, "s") != "ok" or any(
            len(values) < len(times) for values in series
        ):
            continue
        for position, (time, *prices, volume) in enumerate(zip(times, *series)):
            yield {
                "payload_id": payload["payload_id"],
                "position": position,
                "ticker": payload["subject"],
                "date": (
                    None if time is None else datetime.fromtimestamp(time, UTC).date()
                ),
                **dict(zip(("open", "high", "low", "close"), map(number, prices))),
                "volume": as_int(volume),
                "currency": "KZT",
                "run_date": payload["run_date"],
            }


def land_global_prices(folder):
    for payload in payloads(folder, "quotes"):
        quotes = parse_json(payload["body"])
        for timestamp, row in zip(
            as_list(get_path(quotes, "index")), as_list(get_path(quotes, "data"))
        ):
            bars_by_ticker = defaultdict(dict)
            for (ticker, field), value in zip(quotes["columns"], row):
                if value is not None:
                    bars_by_ticker[ticker][field.lower().replace(" ", "_")] = value
            for ticker, bar in bars_by_ticker.items():
                price_fields = ("open", "high", "low", "close", "adj_close")
                yield {
                    "payload_id": payload["payload_id"],
                    "ticker": ticker,
                    "date": parse_iso_date(timestamp),
                    **{name: number(bar.get(name)) for name in price_fields},
                    "volume": as_int(bar.get("volume")),
                    "run_date": payload["run_date"],
                }


def land_macro_pages(folder):
    indicator_names = labels(folder, "indicator")
    for payload in payloads(folder, "macro_page"):
        for position, record in enumerate(
            as_list(get_path(parse_json(payload["body"]), 1))
        ):
            is_nested = isinstance(get_path(record, "country"), dict)
            country = (
                get_path(record, "country", "id")
                if is_nested
                else get_path(record, "countryiso3code")
            )
            yield {
                "payload_id": payload["payload_id"],
                "position": position,
                "country": country or "",
                "indicator_code": payload["subject"],
                "indicator_name": indicator_names.get(payload["subject"]),
                "date": get_path(record, "date"),
                "value": number(get_path(record, "value")),
                "run_date": payload["run_date"],
            }


def land_policy_rates(folder):
    for payload in payloads(folder, "rate_table"):
        tables = find_descendants(parse_html(payload["body"]), "table")
        cells = [
            text_of(cell)
            for table in tables[:1]
            for cell in find_descendants(table, "td", "th")
        ]
        cells = [cell.replace("\xa0", "") for cell in cells if cell]
        decisions = [
            (decided_at.date(), position, float(rate.replace(",", ".")))
            for position, (cell, rate) in enumerate(zip(cells, cells[1:]))
            if len(cell) == 10
            and (decided_at := _parse_local_time(cell, "%d.%m.%Y"))
            and str(decided_at.year) == payload["subject"]
            and re.fullmatch(r"\d+[.,]\d+", rate)
        ]
        if decisions:
            decision_date, _, value = max(decisions)
            yield {
                "payload_id": payload["payload_id"],
                "country": "KZ",
                "indicator_code": "NBK.BASE.RATE",
                "indicator_name": "interest_rate",
                "date": payload["subject"],
                "value": value,
                "decision_date": decision_date,
                "run_date": payload["run_date"],
            }


def land_rss_news(folder):
    def parse_items(payload):
        try:
            root = ElementTree.fromstring(payload["body"] or "")
        except ElementTree.ParseError:
            return
        for item in root.iter("item"):
            if item.findtext("link"):
                yield {
                    "ticker": payload["subject"],
                    "title": item.findtext("title"),
                    "link": item.findtext("link"),
                    "pub_date": item.findtext("pubDate"),
                    "description": item.findtext("description"),
                }

    return _parse_articles(folder, "rss", parse_items, address="link", keep=0)


def land_card_news(folder):
    def parse_cards(payload):
        for card in find_descendants(parse_html(payload["body"]), "article"):
            links = find_descendants(card, "a")
            title = next(map(text_of, find_descendants(card, "h2", "h3", "a")), "")
            if links and links[0].get("href") and title:
                href = links[0].get("href")
                timestamp = next(
                    map(text_of, find_descendants(card, "time", "span")), ""
                )
                yield {
                    "source": "cards",
                    "title": title,
                    "url": (
                        href
                        if href.startswith("http")
                        else get_base_url(payload["url"]) + href
                    ),
                    "pub_date": _normalize_timestamp(timestamp, "%d.%m.%Y · %H:%M"),
                    "language": "ru",
                }

    return _parse_articles(folder, "card_list", parse_cards)


def land_exchange_news(folder):
    def parse_links(payload):
        page = parse_html(payload["body"])
        parent_of = {child: parent for parent in page.iter() for child in parent}
        find_timestamps = cache(
            lambda node: re.findall(r"\d\d\.\d\d\.\d\d\s+\d\d:\d\d", text_of(node))
        )
        for link in find_descendants(page, "a"):
            if "/news/show/" in link.get("href") and text_of(link):
                timestamps = find_timestamps(parent_of[link])
                timestamp = timestamps[0] if timestamps else str(payload["run_date"])
                yield {
                    "source": "exchange",
                    "title": text_of(link),
                    "url": _resolve_url(link, payload),
                    "pub_date": _normalize_timestamp(timestamp, "%d.%m.%y %H:%M"),
                    "language": "ru",
                }

    return _parse_articles(folder, "link_list", parse_links)


def land_section_news(folder):
    def parse_entries(payload):
        page = parse_html(payload["body"])
        is_archive = bool(find_descendants(page, "article", css_class="paged"))
        date_strings = [str(payload["run_date"])]
        for block in find_descendants(page, "article", "h2"):
            if block.tag == "h2":
                if (
                    not is_archive
                    and not find_descendants(block, "a")
                    and _parse_local_time(text_of(block), "%B %d, %Y")
                ):
                    date_strings.append(text_of(block))
                continue
            if is_archive:
                date_strings += map(
                    text_of, find_descendants(block, "div", css_class="date")[:1]
                )
            links = [
                link
                for heading in find_descendants(block, "h2", "h3")
                for link in find_descendants(heading, "a")
            ]
            if links and text_of(links[0]) and links[0].get("href"):
                yield {
                    "source": "sections",
                    "title": text_of(links[0]),
                    "url": links[0].get("href"),
                    "pub_date": _normalize_timestamp(date_strings[-1], "%B %d, %Y"),
                    "language": "en",
                }

    return _parse_articles(folder, "section_list", parse_entries)


def land_legal_acts(folder):
    month_numbers = {
        name: month_number for month_number, name in enumerate(GENITIVE_MONTHS, start=1)
    }

    def parse_acts(payload):
        for post in find_descendants(
            parse_html(payload["body"]), "div", css_class="post_holder"
        ):
            links = [
                link
                for heading in find_descendants(post, "h4")
                for link in find_descendants(heading, "a")
            ]
            description = next(map(text_of, find_descendants(post, "p")), "")
            description_lower = description.lower()
            act_dates = [
                f"{year}-{month_numbers.get(month, 1):02}-{int(day):02}T00:00:00+05:00"
                for day, month, year in re.findall(
                    r"от\s+(\d\d?)\s+(\w+)\s+(\d{4})", description_lower
                )
            ]
            if links:
                yield {
                    "source": "legal",
                    "source_type": "legal",
                    "title": text_of(links[0]),
                    "url": _resolve_url(links[0], payload),
                    "description": description,
                    "pub_date": act_dates[0] if act_dates else str(payload["run_date"]),
                    "doc_type": next(
                        (name for name in ACT_TYPES if name in description_lower), "акт"
                    ),
                    "is_new": bool(
                        find_descendants(post, "span", css_class="status_new")
                    ),
                }

    return _parse_articles(folder, "legal_list", parse_acts)


def land_channel_messages(folder):
    def parse_messages(payload):
        for message in as_list(parse_json(payload["body"])):
            text = get_path(message, "message") or ""
            if not (
                text.strip()
                and get_path(message, "date")
                and get_path(message, "id") is not None
            ):
                continue
            posted_at = datetime.fromisoformat(message["date"]).astimezone(LOCAL_TZ)
            cyrillic_count = len(re.findall("[\u0400-\u04ff]", text))
            if posted_at.date() == payload["run_date"]:
                yield {
                    "source": payload["subject"],
                    "title": text[:200],
                    "url": f"{payload['url']}/{message['id']}",
                    "pub_date": posted_at.isoformat(timespec="seconds"),
                    "language": "ru" if cyrillic_count * 5 > len(text) else "en",
                    "description": text[:500],
                }

    return _parse_articles(folder, "channel", parse_messages)


FEEDS = {
    "rss": ("rss", land_rss_news),
    "cards": ("card_list", land_card_news),
    "sections": ("section_list", land_section_news),
    "exchange": ("link_list", land_exchange_news),
    "legal": ("legal_list", land_legal_acts),
    "channels": ("channel", land_channel_messages),
}


def run_news_landing(folder):
    for feed, (kind, parse) in FEEDS.items():
        article_counts = Counter(row["run_date"] for row in parse(folder))
        for run_date, count in Counter(
            row["run_date"] for row in payloads(folder, kind)
        ).items():
            yield {
                "feed": feed,
                "run_date": run_date,
                "payloads": count,
                "articles": article_counts[run_date],
            }


def news_archive_backfill(folder):
    rows = [
        (feed, row)
        for feed in ("exchange", "sections", "legal")
        for row in FEEDS[feed][1](folder)
    ]
    end_date = max((row["run_date"] for _, row in rows), default=None)
    latest_by_key = {}
    for feed, row in sorted(rows, key=lambda pair: pair[1]["run_date"]):
        file_date = parse_iso_date(row["pub_date"])
        if (
            file_date
            and (end_date - pd.DateOffset(months=12)).date() <= file_date <= end_date
        ):
            file_date = file_date.replace(day=1) if feed == "legal" else file_date
            fields = select_fields(row, "article_id", "title", "url", "pub_date")
            latest_by_key[feed, file_date, row["article_id"]] = {
                "feed": feed,
                "file_date": file_date,
                **fields,
            }
    return latest_by_key.values()


def price_archive_backfill(folder):
    bars_by_feed = {
        feed: [
            bar for bar in parse(folder) if bar["ticker"] is not None and bar["date"]
        ]
        for feed, parse in (
            ("global", land_global_prices),
            ("local", land_local_prices),
        )
    }
    for feed, bars in bars_by_feed.items():
        if not bars:
            continue
        latest_run_date = max(
            bar["run_date"] for feed_bars in bars_by_feed.values() for bar in feed_bars
        )
        trading_days = {bar["date"] for bar in bars if bar["close"] is not None}
        recent_days = [
            day for day in trading_days if 1 <= (latest_run_date - day).days <= 10
        ]
        last_trading_day = max(recent_days, default=latest_run_date - timedelta(days=1))
        bars_by_file = defaultdict(list)
        for bar in bars:
            if date(2000, 1, 1) <= bar["date"] <= last_trading_day:
                bars_by_file[bar["date"].year if feed == "global" else "all"].append(
                    bar
                )
        for file_stem, file_bars in bars_by_file.items():
            yield {
                "feed": feed,
                "file_name": f"{file_stem}.json",
                "last_trading_day": last_trading_day,
                "records": len(file_bars),
                "tickers": len({bar["ticker"] for bar in file_bars}),
                "first_date": min(bar["date"] for bar in file_bars),
                "last_date": max(bar["date"] for bar in file_bars),
            }


def read_price_files(folder):
    def is_well_formed(record):
        values = [
            get_path(record, name)
            for name in ("open", "high", "low", "close", "volume")
        ]
        return isinstance(record, dict) and all(
            x is None or number(x) is not None for x in values
        )

    for payload in payloads(folder, "price_file"):
        path, body = payload["subject"] or "", payload["body"] or ""
        if not path.endswith(".json"):
            continue
        if body.startswith("["):
            records = [None] if parse_json(body) is None else parse_json(body)
        else:
            records = [parse_json(line) for line in body.split("\n") if line.strip()]
        well_formed = list(filter(is_well_formed, records))
        usable = [
            record
            for record in well_formed
            if None not in (record.get("ticker"), record.get("close"))
            and not math.isnan(record["close"])
        ]
        dates = [record["date"] for record in usable if record.get("date") is not None]
        yield {
            "payload_id": payload["payload_id"],
            "feed": get_path(path.split("/"), 1),
            "file_date": parse_iso_date(path.rpartition("/")[2]),
            "is_backfill": "/backfill/" in path,
            "records": len(records),
            "corrupt": len(records) - len(well_formed),
            "usable": len(usable),
            "first_date": min(dates, default=None),
            "last_date": max(dates, default=None),
        }


def _parse_articles(folder, kind, parse, address="url", keep=-1):
    articles_by_key = defaultdict(list)
    for payload in payloads(folder, kind):
        for article in parse(payload):
            article_id = hashlib.md5(article[address].encode()).hexdigest()
            articles_by_key[payload["run_date"], article_id].append(article)
    return [
        {"run_date": run_date, "article_id": article_id, **duplicates[keep]}
        for (run_date, article_id), duplicates in articles_by_key.items()
    ]


def _resolve_url(link, payload):
    href = link.get("href")
    return get_base_url(payload["url"]) + href if href.startswith("/") else href


def _parse_local_time(text, pattern):
    try:
        return datetime.strptime(text, pattern).replace(tzinfo=LOCAL_TZ)
    except ValueError:
        return None


def _normalize_timestamp(text, pattern):
    parsed = _parse_local_time(text, pattern)
    return parsed.isoformat() if parsed else text
