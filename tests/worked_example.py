"""Five synthetic extracts, small enough to compute expected results by hand.

They cover schema drift, two municipalities with the same name, a municipality with no activity,
and missing amounts for February.
"""

from pathlib import Path

EXTRACTS = {
    ("qtd_aprovada", "01/2024"): """
        "Município";"0101 Alpha";"0202 Beta, lab.";"Total"
        "100001 Vila Norte";1.000;-;1.000
        "100002 Rio Azul";200;300;500
        "200002 Rio Azul";1.500;100;1.600
        "300003 Campo Seco";-;-;-
        "Total";2.700;400;3.100
    """,
    ("qtd_aprovada", "02/2024"): """
        "Município";"0101 Alpha";"Total"
        "100002 Rio Azul";900;900
        "Total";900;900
    """,
    ("qtd_aprovada", "01/2025"): """
        "Município";"0202 Beta, lab.";"0303 Gamma; new";"Total"
        "100002 Rio Azul";600;4.400;5.000
        "Total";600;4.400;5.000
    """,
    ("valor_aprovado", "01/2024"): """
        "Município";"0101 Alpha";"0202 Beta, lab.";"Total"
        "100001 Vila Norte";1.234,56;-;1.234,56
        "100002 Rio Azul";10,00;20,50;30,50
        "200002 Rio Azul";100,00;0,94;100,94
        "300003 Campo Seco";-;-;-
        "Total";1.344,56;21,44;1.366,00
    """,
    ("valor_aprovado", "01/2025"): """
        "Município";"0202 Beta, lab.";"0303 Gamma; new";"Total"
        "100002 Rio Azul";49,00;2.000,00;2.049,00
        "Total";49,00;2.000,00;2.049,00
    """,
}


def write_extract(folder: Path, measure: str, period: str, csv_text: str) -> Path:
    """Write one extract with a UTF-8 byte order mark and CRLF line endings."""
    header, *lines = (line.strip() for line in csv_text.strip().splitlines())
    output_lines = [
        f"periodo;conteudo;{header}",
        *(f"{period};{measure};{line}" for line in lines),
    ]
    path = folder / f"amb_{measure}_{period.replace('/', '')}.csv"
    path.write_bytes("\r\n".join(output_lines).encode("utf-8-sig"))
    return path


def write_folder(folder: Path) -> Path:
    """Create the folder and write all five extracts to it."""
    folder.mkdir()
    for (measure, period), csv_text in EXTRACTS.items():
        write_extract(folder, measure, period, csv_text)
    return folder
